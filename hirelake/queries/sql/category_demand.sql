-- uses: mentions, dim_skill
SELECT
    skill_category,
    count(DISTINCT s.skill_name) AS skills_count,
    count(DISTINCT m.skill_name) AS demanded_skills,
    count(id) AS total_mentions,
    round(100 * sum(salary_midpoint) / count(salary_midpoint)) / 100 AS avg_salary
FROM dim_skill s LEFT JOIN mentions m ON m.skill_name = s.skill_name
GROUP BY skill_category
