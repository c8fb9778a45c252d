-- Rows read, kept and rejected per raw table.
WITH c AS (
  SELECT 'action_logs' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE assignment_log_id IS NOT NULL AND timestamp IS NOT NULL AND action IN ('answer_requested', 'assignment_finished', 'assignment_resumed', 'assignment_started', 'continue_selected', 'correct_response', 'explanation_requested', 'hint_requested', 'live_tutor_requested', 'open_response', 'problem_finished', 'problem_started', 'skill_related_video_requested', 'wrong_response')) AS rows_kept
  FROM action_logs
  UNION ALL SELECT 'assignment_details', count(*), count(assignment_log_id) FROM assignment_details
  UNION ALL SELECT 'assignment_relationships', count(*),
         count(*) FILTER (WHERE unit_test_assignment_log_id IS NOT NULL AND in_unit_assignment_log_id IS NOT NULL)
  FROM assignment_relationships
  UNION ALL SELECT 'unit_test_scores', count(*),
         count(*) FILTER (WHERE assignment_log_id IS NOT NULL AND score IN (0, 1)) FROM unit_test_scores
  UNION ALL SELECT 'training_unit_test_scores', count(*),
         count(*) FILTER (WHERE assignment_log_id IS NOT NULL AND score IN (0, 1)) FROM training_unit_test_scores
  UNION ALL SELECT 'evaluation_unit_test_scores', count(*), count(id) FROM evaluation_unit_test_scores
  UNION ALL SELECT 'problem_details', count(*), count(problem_id) FROM problem_details
  UNION ALL SELECT 'sequence_details', count(*), count(sequence_id) FROM sequence_details)
SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS rows_rejected FROM c
