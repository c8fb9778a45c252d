-- The ten grade/unit folder pairs with the lowest mean training score.
WITH g AS (
  SELECT q.sequence_folder_path_level_2, q.sequence_folder_path_level_3, avg(t.score) AS mean_score
  FROM training_unit_test_scores t
  JOIN assignment_details a ON t.assignment_log_id = a.assignment_log_id
  JOIN sequence_details q ON a.sequence_id = q.sequence_id
  WHERE q.sequence_folder_path_level_2 IS NOT NULL AND q.sequence_folder_path_level_3 IS NOT NULL
  GROUP BY 1, 2),
l AS (
  SELECT *, CASE WHEN strpos(sequence_folder_path_level_3, '-') > 0
                 THEN trim(substr(sequence_folder_path_level_3, strpos(sequence_folder_path_level_3, '-') + 1))
            END AS topic
  FROM g)
SELECT CAST(row_number() OVER (ORDER BY mean_score, sequence_folder_path_level_2, sequence_folder_path_level_3) AS INTEGER) AS rank,
       sequence_folder_path_level_2, sequence_folder_path_level_3, topic,
       sequence_folder_path_level_2 || ' / ' || topic AS label, mean_score
FROM l ORDER BY rank LIMIT 10
