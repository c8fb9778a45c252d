-- Grade, domain and the first four parts of each dotted skill code.
SELECT problem_id, problem_skill_code,
       split_part(problem_skill_code, '.', 1) AS grade,
       CASE WHEN strpos(problem_skill_code, '.') = 0 THEN problem_skill_code
            ELSE split_part(problem_skill_code, '.', 1) || '.' || split_part(problem_skill_code, '.', 2) END AS domain,
       string_split(problem_skill_code, '.')[1] AS part_1,
       string_split(problem_skill_code, '.')[2] AS part_2,
       string_split(problem_skill_code, '.')[3] AS part_3,
       string_split(problem_skill_code, '.')[4] AS part_4
FROM problem_details
