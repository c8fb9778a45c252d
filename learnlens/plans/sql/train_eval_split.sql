-- Training rows, plus evaluation rows with their true scores.
SELECT CAST(NULL AS BIGINT) AS id, assignment_log_id, problem_id, CAST(score AS INTEGER) AS score, 'train' AS split
FROM training_unit_test_scores
UNION ALL
SELECT e.id, e.assignment_log_id, e.problem_id, CAST(s.score AS INTEGER), 'eval'
FROM evaluation_unit_test_scores e
JOIN unit_test_scores s ON s.assignment_log_id = e.assignment_log_id AND s.problem_id = e.problem_id
