-- Activity per logged problem.
SELECT problem_id, count(*) AS n_events, count(DISTINCT assignment_log_id) AS n_assignments,
       count(*) FILTER (WHERE action IN ('hint_requested', 'explanation_requested', 'answer_requested',
                                         'skill_related_video_requested', 'live_tutor_requested')) AS n_help,
       n_help / n_events AS help_rate
FROM action_logs WHERE problem_id IS NOT NULL GROUP BY 1
