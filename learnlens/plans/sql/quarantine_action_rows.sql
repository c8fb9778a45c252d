-- Action-log rows failing a check, with the first failing reason.
WITH known AS (
  SELECT assignment_log_id AS k FROM assignment_details
  UNION SELECT in_unit_assignment_log_id FROM assignment_relationships),
r AS (
  SELECT l.*,
         CASE WHEN l.action IS NULL OR l.action NOT IN ('answer_requested', 'assignment_finished', 'assignment_resumed', 'assignment_started', 'continue_selected', 'correct_response', 'explanation_requested', 'hint_requested', 'live_tutor_requested', 'open_response', 'problem_finished', 'problem_started', 'skill_related_video_requested', 'wrong_response') THEN 'unknown_action'
              WHEN l.action NOT IN ('assignment_started', 'assignment_finished', 'assignment_resumed')
                   AND l.problem_id IS NULL THEN 'missing_problem'
              WHEN l.assignment_log_id IS NULL OR l.assignment_log_id NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
                   THEN 'unknown_assignment' END AS reason
  FROM action_logs l)
SELECT * FROM r WHERE reason IS NOT NULL
