-- Share of distinct (problem, tutoring kind) pairs per kind.
WITH pairs AS (SELECT DISTINCT problem_id, available_core_tutoring FROM action_logs
               WHERE problem_id IS NOT NULL AND available_core_tutoring IS NOT NULL),
c AS (SELECT available_core_tutoring, count(*) AS n_problems FROM pairs GROUP BY 1)
SELECT available_core_tutoring,
       CASE available_core_tutoring WHEN 'answer' THEN 'Answer' WHEN 'explanation' THEN 'Explanation'
            WHEN 'hint' THEN 'Hint' WHEN 'no_tutoring' THEN 'No tutoring' END AS tutoring_label,
       n_problems, n_problems / sum(n_problems) OVER () AS share
FROM c
