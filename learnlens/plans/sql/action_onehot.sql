-- A 0/1 column per action name and tutoring kind on every log row.
SELECT assignment_log_id, timestamp, problem_id, action, available_core_tutoring,
  CAST(coalesce(action = 'answer_requested', false) AS INTEGER) AS action_answer_requested,
  CAST(coalesce(action = 'assignment_finished', false) AS INTEGER) AS action_assignment_finished,
  CAST(coalesce(action = 'assignment_resumed', false) AS INTEGER) AS action_assignment_resumed,
  CAST(coalesce(action = 'assignment_started', false) AS INTEGER) AS action_assignment_started,
  CAST(coalesce(action = 'continue_selected', false) AS INTEGER) AS action_continue_selected,
  CAST(coalesce(action = 'correct_response', false) AS INTEGER) AS action_correct_response,
  CAST(coalesce(action = 'explanation_requested', false) AS INTEGER) AS action_explanation_requested,
  CAST(coalesce(action = 'hint_requested', false) AS INTEGER) AS action_hint_requested,
  CAST(coalesce(action = 'live_tutor_requested', false) AS INTEGER) AS action_live_tutor_requested,
  CAST(coalesce(action = 'open_response', false) AS INTEGER) AS action_open_response,
  CAST(coalesce(action = 'problem_finished', false) AS INTEGER) AS action_problem_finished,
  CAST(coalesce(action = 'problem_started', false) AS INTEGER) AS action_problem_started,
  CAST(coalesce(action = 'skill_related_video_requested', false) AS INTEGER) AS action_skill_related_video_requested,
  CAST(coalesce(action = 'wrong_response', false) AS INTEGER) AS action_wrong_response,
  CAST(coalesce(available_core_tutoring = 'answer', false) AS INTEGER) AS available_core_tutoring_answer,
  CAST(coalesce(available_core_tutoring = 'explanation', false) AS INTEGER) AS available_core_tutoring_explanation,
  CAST(coalesce(available_core_tutoring = 'hint', false) AS INTEGER) AS available_core_tutoring_hint,
  CAST(coalesce(available_core_tutoring = 'no_tutoring', false) AS INTEGER) AS available_core_tutoring_no_tutoring
FROM action_logs
