-- Unit-test rows per score value.
SELECT CAST(score AS INTEGER) AS score,
       CASE score WHEN 0 THEN 'Score 0' WHEN 1 THEN 'Score 1' END AS score_label,
       count(*) AS n_rows
FROM unit_test_scores WHERE score IS NOT NULL GROUP BY score
