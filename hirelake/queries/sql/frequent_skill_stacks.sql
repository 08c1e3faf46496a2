-- uses: postings, mentions
WITH RECURSIVE held(id, salary_midpoint, stack) AS (
    SELECT id, salary_midpoint, [skill_name] FROM mentions
    UNION ALL
    SELECT h.id, h.salary_midpoint, list_append(h.stack, skill_name)
    FROM held h JOIN mentions m ON m.id = h.id AND skill_name > h.stack[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY h.stack, skill_name)
        >= (SELECT count(*) FROM postings))
SELECT
    array_to_string(h.stack, ' + ') AS stack, len(h.stack)::INT AS stack_size,
    count(*) AS postings, avg(salary_midpoint) AS avg_salary
FROM held h
WHERE len(h.stack) >= 2
GROUP BY h.stack
