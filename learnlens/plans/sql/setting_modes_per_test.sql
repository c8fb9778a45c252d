-- Most frequent problem settings over each unit-test problem's practice logs (naive fan-out).
WITH feat AS (
  SELECT assignment_log_id, problem_id, score FROM training_unit_test_scores
  UNION ALL SELECT assignment_log_id, problem_id, score FROM evaluation_unit_test_scores),
fr AS (
  SELECT f.assignment_log_id, f.problem_id, f.score, r.in_unit_assignment_log_id
  FROM feat f JOIN assignment_relationships r ON f.assignment_log_id = r.unit_test_assignment_log_id),
ma AS (SELECT problem_id, max_attempts AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND max_attempts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, max_attempts) = 1),
sv AS (SELECT problem_id, score_viewable AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND score_viewable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, score_viewable) = 1),
csv AS (SELECT problem_id, continuous_score_viewable AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND continuous_score_viewable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, continuous_score_viewable) = 1),
lr AS (
  SELECT fr.assignment_log_id AS t, fr.problem_id AS p, coalesce(ma.v, -1) AS ma, coalesce(sv.v, -1) AS sv,
         coalesce(csv.v, -1) AS csv
  FROM fr JOIN action_logs l ON l.assignment_log_id = fr.in_unit_assignment_log_id
  LEFT JOIN ma ON l.problem_id = ma.problem_id LEFT JOIN sv ON l.problem_id = sv.problem_id
  LEFT JOIN csv ON l.problem_id = csv.problem_id),
m1 AS (SELECT t, p, ma AS v, count(*) AS n FROM lr GROUP BY 1, 2, 3
       QUALIFY row_number() OVER (PARTITION BY t, p ORDER BY n DESC, v) = 1),
m2 AS (SELECT t, p, sv AS v, count(*) AS n FROM lr GROUP BY 1, 2, 3
       QUALIFY row_number() OVER (PARTITION BY t, p ORDER BY n DESC, v) = 1),
m3 AS (SELECT t, p, csv AS v, count(*) AS n FROM lr GROUP BY 1, 2, 3
       QUALIFY row_number() OVER (PARTITION BY t, p ORDER BY n DESC, v) = 1),
modes AS (
  SELECT m1.t, m1.p, CAST(m1.v AS DOUBLE) AS mode_max_attempts, CAST(m2.v AS DOUBLE) AS mode_score_viewable,
         CAST(m3.v AS DOUBLE) AS mode_continuous_score_viewable
  FROM m1 JOIN m2 USING (t, p) JOIN m3 USING (t, p))
SELECT t AS unit_test_assignment_log_id, p AS problem_id, mode_max_attempts, mode_score_viewable,
       mode_continuous_score_viewable
FROM modes
