-- Mean of two stand-in predictors per evaluation row.
WITH per AS (
  SELECT r.unit_test_assignment_log_id AS t,
         count(*) FILTER (WHERE l.action = 'correct_response') AS c,
         count(*) FILTER (WHERE l.action = 'wrong_response') AS w
  FROM assignment_relationships r JOIN action_logs l ON l.assignment_log_id = r.in_unit_assignment_log_id
  GROUP BY 1),
pred AS (
  SELECT e.id, e.assignment_log_id, e.problem_id,
         CASE WHEN coalesce(per.c, 0) + coalesce(per.w, 0) > 0 THEN per.c / (per.c + per.w) ELSE 0.5 END AS p
  FROM evaluation_unit_test_scores e LEFT JOIN per ON per.t = e.assignment_log_id),
lab AS (
  SELECT pred.p, s.score AS label, CAST(pred.p >= 0.5 AS INTEGER) AS predicted
  FROM pred JOIN unit_test_scores s ON s.assignment_log_id = pred.assignment_log_id AND s.problem_id = pred.problem_id),
fin AS (
  SELECT r.unit_test_assignment_log_id AS t, sum(CASE WHEN d.assignment_end_time IS NOT NULL THEN 1 ELSE 0 END) AS f,
         count(*) AS k
  FROM assignment_relationships r JOIN assignment_details d ON d.assignment_log_id = r.in_unit_assignment_log_id
  GROUP BY 1),
both_p AS (
  SELECT pred.id, pred.p AS p1, CASE WHEN coalesce(fin.k, 0) > 0 THEN fin.f / fin.k ELSE 0.5 END AS p2
  FROM pred LEFT JOIN fin ON fin.t = pred.assignment_log_id)
SELECT id, p1, p2, (p1 + p2) / 2 AS probability, CAST((p1 + p2) / 2 >= 0.5 AS INTEGER) AS predicted FROM both_p
