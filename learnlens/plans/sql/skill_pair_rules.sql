-- One-to-one domain rules from basket co-occurrence counts.
WITH v AS (SELECT assignment_log_id, problem_id,
         CAST(CASE WHEN bool_or(action = 'open_response') THEN 1
                   WHEN bool_or(action = 'wrong_response' OR action LIKE '%\_requested' ESCAPE '\') THEN 0 ELSE 1 END AS INTEGER) AS verdict
  FROM action_logs WHERE problem_id IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT DISTINCT r.unit_test_assignment_log_id, s.problem_id, CAST(s.score AS INTEGER) AS score,
         r.in_unit_assignment_log_id, v.problem_id AS problem_id_action
  FROM unit_test_scores s
  JOIN assignment_relationships r ON s.assignment_log_id = r.unit_test_assignment_log_id
  JOIN v ON v.assignment_log_id = r.in_unit_assignment_log_id AND v.verdict = s.score
  WHERE s.score IN (0, 1)),
dom AS (SELECT problem_id, CASE WHEN strpos(problem_skill_code, '.') = 0 THEN problem_skill_code ELSE split_part(problem_skill_code, '.', 1) || '.' || split_part(problem_skill_code, '.', 2) END AS domain FROM problem_details),
dp AS (
  SELECT m.*, t.domain AS tested_domain, p.domain AS practice_domain, split_part(t.domain, '.', 1) AS grade
  FROM m LEFT JOIN dom t ON m.problem_id = t.problem_id
  LEFT JOIN dom p ON m.problem_id_action = p.problem_id
  WHERE t.domain IS NOT NULL),
b AS (
  SELECT score, grade, unit_test_assignment_log_id, tested_domain,
         list_sort(list_distinct(list_append(list(practice_domain) FILTER (WHERE practice_domain IS NOT NULL), tested_domain))) AS items
  FROM dp GROUP BY 1, 2, 3, 4),
n AS (SELECT score, grade, count(*) AS nb FROM b GROUP BY 1, 2),
e AS (SELECT score, grade, unit_test_assignment_log_id, tested_domain, unnest(items) AS item FROM b),
one AS (SELECT score, grade, item, count(*) AS c FROM e GROUP BY 1, 2, 3),
two AS (
  SELECT x.score, x.grade, x.item AS a, y.item AS c, count(*) AS n_ab
  FROM e x JOIN e y ON x.score = y.score AND x.grade = y.grade
    AND x.unit_test_assignment_log_id = y.unit_test_assignment_log_id AND x.tested_domain = y.tested_domain
    AND x.item <> y.item
  GROUP BY 1, 2, 3, 4)
SELECT two.score, two.grade, two.a AS antecedent, two.c AS consequent,
       two.n_ab / n.nb AS support, two.n_ab / oa.c AS confidence,
       (two.n_ab / oa.c) / (oc.c / n.nb) AS lift
FROM two JOIN n USING (score, grade)
JOIN one oa ON oa.score = two.score AND oa.grade = two.grade AND oa.item = two.a
JOIN one oc ON oc.score = two.score AND oc.grade = two.grade AND oc.item = two.c
WHERE two.n_ab / n.nb >= CASE two.score WHEN 0 THEN 0.05 ELSE 0.1 END AND two.n_ab / oa.c >= 0.5
