-- Unit-test problems linked to practice problems whose verdict equals the score.
WITH v AS (SELECT assignment_log_id, problem_id,
         CAST(CASE WHEN bool_or(action = 'open_response') THEN 1
                   WHEN bool_or(action IN ('wrong_response', 'hint_requested', 'explanation_requested', 'live_tutor_requested', 'skill_related_video_requested', 'answer_requested')) THEN 0 ELSE 1 END AS INTEGER) AS verdict
  FROM action_logs WHERE problem_id IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT DISTINCT r.unit_test_assignment_log_id, s.problem_id, CAST(s.score AS INTEGER) AS score,
         r.in_unit_assignment_log_id, v.problem_id AS problem_id_action
  FROM unit_test_scores s
  JOIN assignment_relationships r ON s.assignment_log_id = r.unit_test_assignment_log_id
  JOIN v ON v.assignment_log_id = r.in_unit_assignment_log_id AND v.verdict = s.score
  WHERE s.score IN (0, 1))
SELECT * FROM m
