-- Runs of a student's events with no pause of more than 30 minutes.
WITH events AS (
  SELECT student_id, l.timestamp AS t, l.assignment_log_id, l.problem_id,
         row_number() OVER (PARTITION BY student_id ORDER BY l.timestamp) AS n
    FROM action_logs l JOIN assignment_details d USING (assignment_log_id) WHERE student_id IS NOT NULL),
marked AS (
  SELECT b.*, CASE WHEN b.t - a.t > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM events b LEFT JOIN events a ON a.student_id = b.student_id AND a.n = b.n - 1),
placed AS (
  SELECT *, sum(starts) OVER (PARTITION BY student_id ORDER BY n) AS session FROM marked)
SELECT student_id, min(t) AS session_start, max(t) AS session_end,
       (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS duration_seconds, count(*) AS n_events,
       count(DISTINCT assignment_log_id) AS n_assignments, count(DISTINCT problem_id) AS n_problems
  FROM placed GROUP BY student_id, session
