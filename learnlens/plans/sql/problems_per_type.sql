-- Problems per problem type.
SELECT problem_type, count(*) AS n_problems FROM problem_details
WHERE problem_type IS NOT NULL GROUP BY 1
