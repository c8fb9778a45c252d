-- Score rows (training + evaluation) per multipart problem group.
WITH r AS (SELECT problem_id FROM training_unit_test_scores
           UNION ALL SELECT problem_id FROM evaluation_unit_test_scores)
SELECT p.problem_multipart_id, count(*) AS frequency
FROM r JOIN problem_details p ON r.problem_id = p.problem_id
WHERE p.problem_multipart_id IS NOT NULL GROUP BY 1
