-- Unit-test problems per grade with a low skill-video request rate.
WITH video AS (SELECT DISTINCT problem_id FROM action_logs
          WHERE action = 'skill_related_video_requested' AND problem_id IS NOT NULL),
pairs AS (
  SELECT s.assignment_log_id AS t, s.problem_id AS p, s.score, r.in_unit_assignment_log_id AS iu
  FROM unit_test_scores s LEFT JOIN assignment_relationships r ON s.assignment_log_id = r.unit_test_assignment_log_id),
j AS (
  SELECT pairs.*, l.action, l.available_core_tutoring AS act, l.problem_id AS lp,
         (l.action = 'problem_started' AND v.problem_id IS NOT NULL) AS vs
  FROM pairs LEFT JOIN action_logs l ON l.assignment_log_id = pairs.iu
  LEFT JOIN video v ON v.problem_id = l.problem_id),
g AS (
  SELECT t, p, max(score) AS score, count(DISTINCT lp) AS np,
         count(*) FILTER (WHERE action = 'hint_requested') AS c_hint,
         count(*) FILTER (WHERE action = 'explanation_requested') AS c_expl,
         count(*) FILTER (WHERE action = 'answer_requested') AS c_ans,
         count(*) FILTER (WHERE action = 'skill_related_video_requested') AS c_video,
         count(*) FILTER (WHERE action = 'live_tutor_requested') AS c_live,
         count(*) FILTER (WHERE action = 'correct_response') AS c_corr,
         count(*) FILTER (WHERE action = 'wrong_response') AS c_wrong,
         count(*) FILTER (WHERE act = 'hint') AS t_hint,
         count(*) FILTER (WHERE act = 'explanation') AS t_expl,
         count(*) FILTER (WHERE act = 'answer') AS t_ans,
         count(*) FILTER (WHERE vs) AS v
  FROM j GROUP BY 1, 2),
rates AS (
  SELECT g.t AS unit_test_assignment_log_id, g.p AS problem_id, CAST(g.score AS INTEGER) AS score,
         split_part(pd.problem_skill_code, '.', 1) AS grade, g.np AS number_of_problems,
         CASE WHEN (CASE WHEN (t_hint) <> 0 THEN (c_hint) / (t_hint) WHEN (c_hint) > 0 THEN CAST('inf' AS DOUBLE) END) > 1 THEN 1.0 ELSE (CASE WHEN (t_hint) <> 0 THEN (c_hint) / (t_hint) WHEN (c_hint) > 0 THEN CAST('inf' AS DOUBLE) END) END AS hint_requested,
         CASE WHEN (CASE WHEN (t_expl) <> 0 THEN (c_expl) / (t_expl) WHEN (c_expl) > 0 THEN CAST('inf' AS DOUBLE) END) > 1 THEN 1.0 ELSE (CASE WHEN (t_expl) <> 0 THEN (c_expl) / (t_expl) WHEN (c_expl) > 0 THEN CAST('inf' AS DOUBLE) END) END AS explanation_requested,
         CASE WHEN (CASE WHEN (t_ans) <> 0 THEN (c_ans) / (t_ans) WHEN (c_ans) > 0 THEN CAST('inf' AS DOUBLE) END) > 1 THEN 1.0 ELSE (CASE WHEN (t_ans) <> 0 THEN (c_ans) / (t_ans) WHEN (c_ans) > 0 THEN CAST('inf' AS DOUBLE) END) END AS answer_requested,
         CASE WHEN (np) <> 0 THEN (c_ans + c_hint + c_expl + c_video + c_live) / (np) WHEN (c_ans + c_hint + c_expl + c_video + c_live) > 0 THEN CAST('inf' AS DOUBLE) END AS total_req_tutoring,
         CASE WHEN (v) <> 0 THEN (c_video) / (v) WHEN (c_video) > 0 THEN CAST('inf' AS DOUBLE) END AS skill_video_requested,
         CASE WHEN (v) <> 0 THEN (c_live) / (v) WHEN (c_live) > 0 THEN CAST('inf' AS DOUBLE) END AS live_tutor_requested,
         CASE WHEN (CASE WHEN (np) <> 0 THEN (c_corr) / (np) WHEN (c_corr) > 0 THEN CAST('inf' AS DOUBLE) END) > 1 THEN 1.0 ELSE (CASE WHEN (np) <> 0 THEN (c_corr) / (np) WHEN (c_corr) > 0 THEN CAST('inf' AS DOUBLE) END) END AS correct_response,
         CASE WHEN (CASE WHEN (np) <> 0 THEN (c_wrong) / (np) WHEN (c_wrong) > 0 THEN CAST('inf' AS DOUBLE) END) > 1 THEN 1.0 ELSE (CASE WHEN (np) <> 0 THEN (c_wrong) / (np) WHEN (c_wrong) > 0 THEN CAST('inf' AS DOUBLE) END) END AS wrong_response
  FROM g LEFT JOIN problem_details pd ON g.p = pd.problem_id)
SELECT grade, count(*) AS n_low FROM rates WHERE grade IS NOT NULL AND skill_video_requested < 0.3 GROUP BY 1
