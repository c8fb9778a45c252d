-- Problems with at least one skill-video request.
SELECT DISTINCT problem_id FROM action_logs
WHERE action = 'skill_related_video_requested' AND problem_id IS NOT NULL
