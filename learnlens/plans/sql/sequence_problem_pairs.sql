-- One row per sequence and distinct listed problem.
SELECT DISTINCT sequence_id, item AS problem_id
FROM (SELECT sequence_id,
             trim(unnest(string_split(replace(replace(sequence_problem_ids, '[', ''), ']', ''), ','))) AS item
      FROM sequence_details WHERE sequence_problem_ids IS NOT NULL) t
WHERE item <> ''
