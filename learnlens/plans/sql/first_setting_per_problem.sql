-- First non-null value of each problem setting per logged problem.
WITH p AS (SELECT DISTINCT problem_id FROM action_logs WHERE problem_id IS NOT NULL),
ma AS (SELECT problem_id, max_attempts AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND max_attempts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, max_attempts) = 1),
act AS (SELECT problem_id, available_core_tutoring AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND available_core_tutoring IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, available_core_tutoring) = 1),
sv AS (SELECT problem_id, score_viewable AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND score_viewable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, score_viewable) = 1),
csv AS (SELECT problem_id, continuous_score_viewable AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND continuous_score_viewable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, continuous_score_viewable) = 1)
SELECT p.problem_id, ma.v AS max_attempts, act.v AS available_core_tutoring, sv.v AS score_viewable,
       csv.v AS continuous_score_viewable
FROM p LEFT JOIN ma USING (problem_id) LEFT JOIN act USING (problem_id)
LEFT JOIN sv USING (problem_id) LEFT JOIN csv USING (problem_id)
