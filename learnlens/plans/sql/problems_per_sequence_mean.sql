-- Mean number of distinct listed problems over sequences with at least one.
WITH pairs AS (
  SELECT DISTINCT sequence_id, item
  FROM (SELECT sequence_id,
               trim(unnest(string_split(replace(replace(sequence_problem_ids, '[', ''), ']', ''), ','))) AS item
        FROM sequence_details) t
  WHERE item <> ''),
per AS (SELECT sequence_id, count(*) AS n FROM pairs GROUP BY 1)
SELECT count(*) AS n_sequences, avg(n) AS mean_problems FROM per
