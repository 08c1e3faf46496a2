-- uses: mentions, dim_skill
WITH pay AS (
    SELECT
        skill_name, count(*) AS postings_with_salary,
        round(min(salary_min))::BIGINT AS min_salary,
        round(sum(salary_midpoint) / count(salary_midpoint))::BIGINT AS avg_midpoint_salary,
        round(max(salary_max))::BIGINT AS max_salary
    FROM mentions
    WHERE salary_midpoint IS NOT NULL
    GROUP BY skill_name)
SELECT
    skill_name, (row_number() OVER (ORDER BY avg_midpoint_salary DESC, skill_name))::INT AS rank,
    skill_display_name, skill_category, pay.* EXCLUDE (skill_name)
FROM pay JOIN dim_skill USING (skill_name)
QUALIFY rank <= 15
