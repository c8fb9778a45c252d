-- Final per-assignment progress over the whole action log.
SELECT assignment_log_id, count(*) AS n_events,
       count(*) FILTER (WHERE action = 'problem_started') AS n_started,
       count(*) FILTER (WHERE action = 'problem_finished') AS n_finished,
       count(DISTINCT problem_id) AS n_problems, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       bool_or(coalesce(action = 'assignment_finished', false)) AS finished
FROM action_logs GROUP BY 1
