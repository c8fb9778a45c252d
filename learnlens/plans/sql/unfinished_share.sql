-- Per unit test, linked in-unit assignments and the share never finished.
WITH j AS (
  SELECT r.unit_test_assignment_log_id, r.in_unit_assignment_log_id,
         CASE WHEN d.assignment_log_id IS NOT NULL AND d.assignment_end_time IS NULL THEN 1 ELSE 0 END AS nf
  FROM assignment_relationships r
  LEFT JOIN assignment_details d ON r.in_unit_assignment_log_id = d.assignment_log_id
  WHERE r.unit_test_assignment_log_id IS NOT NULL),
g AS (SELECT unit_test_assignment_log_id, count(DISTINCT in_unit_assignment_log_id) AS n_in_unit,
             sum(nf) AS n_unfinished FROM j GROUP BY 1)
SELECT unit_test_assignment_log_id, n_in_unit, CAST(n_unfinished AS BIGINT) AS n_unfinished,
       CASE WHEN n_in_unit > 0 THEN round_even(n_unfinished / n_in_unit, 4) END AS notfinish_percent
FROM g
