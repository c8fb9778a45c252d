-- Final per-hour counts of the 14 action names over the whole log.
SELECT date_trunc('hour', timestamp) AS window_start, action, count(*) AS n_events
FROM action_logs WHERE action IN ('answer_requested', 'assignment_finished', 'assignment_resumed', 'assignment_started', 'continue_selected', 'correct_response', 'explanation_requested', 'hint_requested', 'live_tutor_requested', 'open_response', 'problem_finished', 'problem_started', 'skill_related_video_requested', 'wrong_response') GROUP BY 1, 2
