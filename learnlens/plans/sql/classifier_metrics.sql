-- Accuracy, precision, recall and F1 of the correct-response-share predictor.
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
g AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE label = predicted) AS hits
  FROM lab),
m AS (
  SELECT n_rows, CASE WHEN n_rows > 0 THEN hits / n_rows ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM g)
SELECT n_rows, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
