-- Action counts and setting modes for unit-test problems with practice logs (naive fan-out).
WITH feat AS (
  SELECT assignment_log_id, problem_id, score FROM training_unit_test_scores
  UNION ALL SELECT assignment_log_id, problem_id, score FROM evaluation_unit_test_scores),
fr AS (
  SELECT f.assignment_log_id, f.problem_id, f.score, r.in_unit_assignment_log_id
  FROM feat f JOIN assignment_relationships r ON f.assignment_log_id = r.unit_test_assignment_log_id),
kind AS (SELECT problem_id, available_core_tutoring AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND available_core_tutoring IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, available_core_tutoring) = 1),
logs AS (SELECT l.assignment_log_id, l.action, k.v AS kind FROM action_logs l LEFT JOIN kind k ON l.problem_id = k.problem_id),
ma AS (SELECT problem_id, max_attempts AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND max_attempts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, max_attempts) = 1),
sv AS (SELECT problem_id, score_viewable AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND score_viewable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, score_viewable) = 1),
csv AS (SELECT problem_id, continuous_score_viewable AS v FROM action_logs
  WHERE problem_id IS NOT NULL AND continuous_score_viewable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY timestamp, continuous_score_viewable) = 1),
lr AS (
  SELECT fr.assignment_log_id AS t, fr.problem_id AS p, coalesce(ma.v, -1) AS ma, coalesce(sv.v, -1) AS sv,
         coalesce(csv.v, -1) AS csv
  FROM fr JOIN action_logs l ON l.assignment_log_id = fr.in_unit_assignment_log_id
  LEFT JOIN ma ON l.problem_id = ma.problem_id LEFT JOIN sv ON l.problem_id = sv.problem_id
  LEFT JOIN csv ON l.problem_id = csv.problem_id),
m1 AS (SELECT t, p, ma AS v, count(*) AS n FROM lr GROUP BY 1, 2, 3
       QUALIFY row_number() OVER (PARTITION BY t, p ORDER BY n DESC, v) = 1),
m2 AS (SELECT t, p, sv AS v, count(*) AS n FROM lr GROUP BY 1, 2, 3
       QUALIFY row_number() OVER (PARTITION BY t, p ORDER BY n DESC, v) = 1),
m3 AS (SELECT t, p, csv AS v, count(*) AS n FROM lr GROUP BY 1, 2, 3
       QUALIFY row_number() OVER (PARTITION BY t, p ORDER BY n DESC, v) = 1),
modes AS (
  SELECT m1.t, m1.p, CAST(m1.v AS DOUBLE) AS mode_max_attempts, CAST(m2.v AS DOUBLE) AS mode_score_viewable,
         CAST(m3.v AS DOUBLE) AS mode_continuous_score_viewable
  FROM m1 JOIN m2 USING (t, p) JOIN m3 USING (t, p)),
c AS (
  SELECT fr.assignment_log_id AS t, fr.problem_id AS p, CAST(max(fr.score) AS INTEGER) AS score,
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
  FROM fr JOIN logs l ON l.assignment_log_id = fr.in_unit_assignment_log_id
  GROUP BY 1, 2)
SELECT c.t AS unit_test_assignment_log_id, c.p AS problem_id, c.score,
action_answer_requested, action_assignment_finished, action_assignment_resumed, action_assignment_started, action_continue_selected, action_correct_response, action_explanation_requested, action_hint_requested, action_live_tutor_requested, action_open_response, action_problem_finished, action_problem_started, action_skill_related_video_requested, action_wrong_response,
available_core_tutoring_answer, available_core_tutoring_explanation, available_core_tutoring_hint, available_core_tutoring_no_tutoring,
mode_max_attempts, mode_score_viewable, mode_continuous_score_viewable
FROM c JOIN modes USING (t, p)
