-- Per class and sequence: finished, late and median working time, and the problem that most students failed.
WITH pairs AS (
  SELECT assignment_log_id, problem_id,
         (count(*) FILTER (action = 'open_response') = 0 AND count(*) FILTER (action IN (
           'wrong_response', 'answer_requested', 'explanation_requested', 'hint_requested', 'live_tutor_requested',
           'skill_related_video_requested')) > 0)::INT AS failed
    FROM action_logs WHERE problem_id IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT class_id, sequence_id, problem_id, count(*) AS n, avg(failed) AS share
    FROM pairs JOIN assignment_details USING (assignment_log_id) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY class_id, sequence_id ORDER BY share DESC, n DESC, problem_id) AS place FROM shares),
work AS (
  SELECT class_id, sequence_id, count(DISTINCT student_id) AS n_students, count(*) AS n_assignments,
         count(*) FILTER (assignment_end_time IS NULL) AS n_unfinished,
         count(*) FILTER (assignment_end_time > assignment_due_date) AS n_late,
         median((epoch_us(assignment_end_time) - epoch_us(assignment_start_time)) / 6e7) AS median_minutes
    FROM assignment_details GROUP BY ALL)
SELECT w.*, r.problem_id AS hardest_problem, r.share AS failed_share
  FROM work w LEFT JOIN ranked r ON r.class_id = w.class_id AND r.sequence_id = w.sequence_id AND r.place = 1
