-- What students do right after a hint or explanation, and how retries without help go on the same problem.
WITH used AS (
  SELECT * FROM action_logs WHERE problem_id IS NOT NULL AND action IN (
    'correct_response', 'wrong_response', 'answer_requested', 'explanation_requested', 'hint_requested',
    'live_tutor_requested', 'skill_related_video_requested')),
moments AS (
  SELECT assignment_log_id, problem_id, timestamp AS t,
         CASE WHEN count(*) FILTER (action LIKE '%requested') > 0 THEN 'help'
              WHEN count(*) FILTER (action = 'wrong_response') > 0 THEN 'wrong' ELSE 'right' END AS moment
    FROM used GROUP BY ALL),
ordered AS (
  SELECT *, lead(moment) OVER (PARTITION BY assignment_log_id, problem_id ORDER BY t) AS then_moment FROM moments),
helps AS (
  SELECT DISTINCT assignment_log_id, problem_id, timestamp AS t, 'hint' AS kind, hint_id AS help_id
    FROM used WHERE action = 'hint_requested' AND hint_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT assignment_log_id, problem_id, timestamp, 'explanation', explanation_id
    FROM used WHERE action = 'explanation_requested' AND explanation_id IS NOT NULL),
retries AS (
  SELECT problem_id, count(*) FILTER (then_moment = 'right') / nullif(count(*) FILTER (then_moment IN ('right', 'wrong')), 0) AS retry_rate
    FROM ordered WHERE moment = 'wrong' GROUP BY problem_id)
SELECT h.problem_id, kind, help_id, count(*) AS n_requests, count(*) FILTER (then_moment = 'right') AS n_right,
       count(*) FILTER (then_moment = 'wrong') AS n_wrong, count(*) FILTER (then_moment = 'help') AS n_more_help,
       count(*) FILTER (then_moment IS NULL) AS n_left,
       count(*) FILTER (then_moment = 'right') / nullif(count(*) FILTER (then_moment IN ('right', 'wrong')), 0) AS correct_rate,
       any_value(retry_rate) AS retry_rate
  FROM helps h JOIN ordered o USING (assignment_log_id, problem_id, t) LEFT JOIN retries r ON r.problem_id = h.problem_id
 GROUP BY h.problem_id, kind, help_id
