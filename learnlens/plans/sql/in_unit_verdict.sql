-- Inferred outcome of each practice problem.
SELECT assignment_log_id, problem_id,
         CAST(CASE WHEN bool_or(action = 'open_response') THEN 1
                   WHEN bool_or(action IN ('wrong_response', 'hint_requested', 'explanation_requested', 'live_tutor_requested', 'skill_related_video_requested', 'answer_requested')) THEN 0 ELSE 1 END AS INTEGER) AS verdict
  FROM action_logs WHERE problem_id IS NOT NULL GROUP BY 1, 2
