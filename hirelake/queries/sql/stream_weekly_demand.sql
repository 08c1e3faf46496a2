-- uses: mentions
SELECT
    date_trunc('week', date_id)::DATE AS week_start, skill_name,
    coalesce(category, 'other') AS skill_category, count(*) AS postings,
    avg(salary_midpoint) AS avg_salary
FROM mentions LEFT JOIN skill_taxonomy ON skill = skill_name
WHERE date_id IS NOT NULL
GROUP BY ALL
