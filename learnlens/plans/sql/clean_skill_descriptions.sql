-- Normalised skill description text.
SELECT problem_id,
       trim(regexp_replace(
         regexp_replace(
           regexp_replace(lower(coalesce(problem_skill_description, '')),
                          '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
           '[^a-z0-9 ]', '', 'g'),
         ' +', ' ', 'g')) AS clean_description
FROM problem_details
