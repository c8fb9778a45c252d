-- Training and evaluation rows stacked with their split.
SELECT CAST(NULL AS BIGINT) AS id, assignment_log_id, problem_id, CAST(score AS INTEGER) AS score, 'train' AS split
FROM training_unit_test_scores
UNION ALL
SELECT id, assignment_log_id, problem_id, CAST(NULL AS INTEGER), 'eval' FROM evaluation_unit_test_scores
