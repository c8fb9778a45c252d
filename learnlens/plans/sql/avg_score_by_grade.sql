-- Mean unit-test score per grade of the tested problem's skill code.
SELECT split_part(p.problem_skill_code, '.', 1) AS grade,
       round_even(avg(s.score), 2) AS mean_score, count(*) AS n_rows
FROM unit_test_scores s JOIN problem_details p ON s.problem_id = p.problem_id
WHERE p.problem_skill_code IS NOT NULL
GROUP BY 1
