-- Sequences to the graph's problems listed in them.
WITH tested AS (
  SELECT assignment_log_id, problem_id FROM training_unit_test_scores
  UNION ALL SELECT assignment_log_id, problem_id FROM evaluation_unit_test_scores),
base AS (
  SELECT s.assignment_log_id, s.problem_id, d.student_id FROM tested s
  JOIN assignment_details d ON d.assignment_log_id = s.assignment_log_id
  WHERE s.assignment_log_id IN (SELECT unit_test_assignment_log_id FROM assignment_relationships)),
sp AS (
  SELECT DISTINCT node_1, node_2 FROM (
    SELECT 'stu_' || student_id AS node_1, 'prob_' || problem_id AS node_2 FROM base
    UNION ALL
    SELECT 'stu_' || b.student_id, 'prob_' || l.problem_id
    FROM base b JOIN assignment_relationships r ON b.assignment_log_id = r.unit_test_assignment_log_id
    JOIN action_logs l ON l.assignment_log_id = r.in_unit_assignment_log_id
    WHERE l.problem_id IS NOT NULL) x
  WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL),
items AS (
  SELECT sequence_id, trim(unnest(string_split(replace(replace(sequence_problem_ids, '[', ''), ']', ''), ','))) AS item
  FROM sequence_details)
SELECT DISTINCT 'seq_' || sequence_id AS node_1, 'prob_' || item AS node_2 FROM items
WHERE 'prob_' || item IN (SELECT node_2 FROM sp) AND sequence_id IS NOT NULL
