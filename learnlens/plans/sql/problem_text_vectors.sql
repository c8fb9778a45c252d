-- The 32-number text vector of each problem as a numeric list.
WITH p AS (
  SELECT problem_id, problem_text_bert_pca AS t,
         list_transform(string_split(replace(replace(problem_text_bert_pca, '[', ''), ']', ''), ','),
                        lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS v
  FROM problem_details)
SELECT problem_id,
       CASE WHEN t IS NOT NULL AND len(v) = 32 AND len(list_filter(v, lambda x: x IS NULL)) = 0 THEN v END AS vector
FROM p
