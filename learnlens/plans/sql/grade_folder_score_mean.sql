-- Mean training score per grade folder of the assigned sequence.
SELECT q.sequence_folder_path_level_2, avg(t.score) AS mean_score, count(*) AS n_rows
FROM training_unit_test_scores t
JOIN assignment_details a ON t.assignment_log_id = a.assignment_log_id
JOIN sequence_details q ON a.sequence_id = q.sequence_id
WHERE q.sequence_folder_path_level_2 IS NOT NULL
GROUP BY 1
