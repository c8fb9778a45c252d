-- Each distinct action-log row once.
SELECT DISTINCT * FROM action_logs
