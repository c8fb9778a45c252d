-- Practice actions per unit-test problem, by action and problem tutoring kind (naive fan-out).
WITH feat AS (
  SELECT assignment_log_id, problem_id, score FROM training_unit_test_scores
  UNION ALL SELECT assignment_log_id, problem_id, score FROM evaluation_unit_test_scores),
fr AS (
  SELECT f.assignment_log_id, f.problem_id, f.score, r.in_unit_assignment_log_id
  FROM feat f JOIN assignment_relationships r ON f.assignment_log_id = r.unit_test_assignment_log_id),
kind AS (SELECT problem_id, available_core_tutoring AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND available_core_tutoring IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, available_core_tutoring) = 1),
logs AS (SELECT l.assignment_log_id, l.action, k.v AS kind FROM action_logs l LEFT JOIN kind k ON l.problem_id = k.problem_id)
SELECT fr.assignment_log_id AS unit_test_assignment_log_id, fr.problem_id, CAST(max(fr.score) AS INTEGER) AS score,
  count(l.action) FILTER (WHERE l.action = 'answer_requested') AS action_answer_requested,
  count(l.action) FILTER (WHERE l.action = 'assignment_finished') AS action_assignment_finished,
  count(l.action) FILTER (WHERE l.action = 'assignment_resumed') AS action_assignment_resumed,
  count(l.action) FILTER (WHERE l.action = 'assignment_started') AS action_assignment_started,
  count(l.action) FILTER (WHERE l.action = 'continue_selected') AS action_continue_selected,
  count(l.action) FILTER (WHERE l.action = 'correct_response') AS action_correct_response,
  count(l.action) FILTER (WHERE l.action = 'explanation_requested') AS action_explanation_requested,
  count(l.action) FILTER (WHERE l.action = 'hint_requested') AS action_hint_requested,
  count(l.action) FILTER (WHERE l.action = 'live_tutor_requested') AS action_live_tutor_requested,
  count(l.action) FILTER (WHERE l.action = 'open_response') AS action_open_response,
  count(l.action) FILTER (WHERE l.action = 'problem_finished') AS action_problem_finished,
  count(l.action) FILTER (WHERE l.action = 'problem_started') AS action_problem_started,
  count(l.action) FILTER (WHERE l.action = 'skill_related_video_requested') AS action_skill_related_video_requested,
  count(l.action) FILTER (WHERE l.action = 'wrong_response') AS action_wrong_response,
  count(l.action) FILTER (WHERE l.kind = 'answer') AS available_core_tutoring_answer,
  count(l.action) FILTER (WHERE l.kind = 'explanation') AS available_core_tutoring_explanation,
  count(l.action) FILTER (WHERE l.kind = 'hint') AS available_core_tutoring_hint,
  count(l.action) FILTER (WHERE l.kind = 'no_tutoring') AS available_core_tutoring_no_tutoring
FROM fr LEFT JOIN logs l ON l.assignment_log_id = fr.in_unit_assignment_log_id
GROUP BY 1, 2
