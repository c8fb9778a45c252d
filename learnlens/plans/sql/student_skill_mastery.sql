-- Success per student and skill domain in practice and in unit tests.
WITH pairs AS (
  SELECT assignment_log_id, problem_id, 'p' AS kind,
         CASE WHEN bool_or(action = 'open_response') THEN 1
              WHEN bool_or(action IN ('wrong_response', 'hint_requested', 'explanation_requested', 'live_tutor_requested', 'skill_related_video_requested', 'answer_requested')) THEN 0 ELSE 1 END AS solved
    FROM action_logs WHERE problem_id IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT assignment_log_id, problem_id, 't', max(score) FROM unit_test_scores GROUP BY 1, 2),
skills AS (
  SELECT problem_id, array_to_string(string_split(problem_skill_code, '.')[1:2], '.') AS domain FROM problem_details)
SELECT student_id, domain,
       count(*) FILTER (kind = 'p') AS n_practised, avg(solved) FILTER (kind = 'p') AS practice_rate,
       count(*) FILTER (kind = 't') AS n_tested, avg(solved) FILTER (kind = 't') AS test_rate
  FROM pairs JOIN assignment_details USING (assignment_log_id) JOIN skills USING (problem_id)
 WHERE student_id IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2
