-- uses: mentions, dim_skill
SELECT
    skill_category, count(DISTINCT skill_sk) AS skills_count, count(id) AS total_mentions,
    coalesce(round(sum(salary_midpoint) / count(salary_midpoint)), 0)::BIGINT AS avg_salary
FROM dim_skill LEFT JOIN mentions USING (skill_name)
GROUP BY skill_category
