-- Per unit-test problem with links: the test's sequence and unfinished share.
WITH pairs AS (
  SELECT DISTINCT assignment_log_id, problem_id FROM (
    SELECT assignment_log_id, problem_id FROM training_unit_test_scores
    UNION ALL SELECT assignment_log_id, problem_id FROM evaluation_unit_test_scores) x),
j AS (
  SELECT r.unit_test_assignment_log_id, r.in_unit_assignment_log_id,
         CASE WHEN d.assignment_log_id IS NOT NULL AND d.assignment_end_time IS NULL THEN 1 ELSE 0 END AS nf
  FROM assignment_relationships r
  LEFT JOIN assignment_details d ON r.in_unit_assignment_log_id = d.assignment_log_id),
g AS (SELECT unit_test_assignment_log_id, count(DISTINCT in_unit_assignment_log_id) AS n_in_unit,
             sum(nf) AS n_unfinished FROM j GROUP BY 1)
SELECT p.assignment_log_id AS unit_test_assignment_log_id, p.problem_id, d.sequence_id, g.n_in_unit,
       round_even(g.n_unfinished / g.n_in_unit, 4) AS notfinish_percent
FROM pairs p JOIN g ON p.assignment_log_id = g.unit_test_assignment_log_id
LEFT JOIN assignment_details d ON d.assignment_log_id = p.assignment_log_id
