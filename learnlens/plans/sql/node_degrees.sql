-- Degree of every node of the undirected teacher-class and student-class graph.
WITH tested AS (
  SELECT assignment_log_id, problem_id FROM training_unit_test_scores
  UNION ALL SELECT assignment_log_id, problem_id FROM evaluation_unit_test_scores),
ent AS (
  SELECT t.teacher_id AS t_te, t.class_id AS t_cl, t.student_id AS t_stu,
         u.teacher_id AS u_te, u.class_id AS u_cl, u.student_id AS u_stu
  FROM tested s
  JOIN assignment_relationships r ON s.assignment_log_id = r.unit_test_assignment_log_id
  JOIN assignment_details t ON t.assignment_log_id = r.unit_test_assignment_log_id
  JOIN assignment_details u ON u.assignment_log_id = r.in_unit_assignment_log_id),
te AS (
  SELECT DISTINCT node_1, node_2 FROM (
    SELECT 'te_' || t_te AS node_1, 'cl_' || t_cl AS node_2 FROM ent
    UNION ALL SELECT 'te_' || u_te, 'cl_' || u_cl FROM ent) x
  WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL),
sc AS (
  SELECT DISTINCT node_1, node_2 FROM (
    SELECT 'stu_' || t_stu AS node_1, 'cl_' || t_cl AS node_2 FROM ent
    UNION ALL SELECT 'stu_' || u_stu, 'cl_' || u_cl FROM ent) x
  WHERE node_1 IS NOT NULL AND node_2 IS NOT NULL),
e AS (SELECT * FROM te UNION ALL SELECT * FROM sc),
u AS (SELECT DISTINCT node_1 AS a, node_2 AS b FROM e UNION SELECT node_2, node_1 FROM e)
SELECT a AS node, count(*) AS degree FROM u WHERE a <> b GROUP BY 1
