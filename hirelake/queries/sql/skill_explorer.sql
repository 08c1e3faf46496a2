-- uses: postings, mentions, dim_skill
SELECT
    skill_name, skill_sk, skill_display_name, skill_category,
    (row_number() OVER (ORDER BY count(id) DESC, skill_display_name))::INT AS rank,
    count(id) AS posting_count,
    round(10000 * count(id) / (SELECT count(*) FROM postings)) / 100 AS market_penetration_pct,
    coalesce(round(sum(salary_midpoint) / count(salary_midpoint)), 0)::BIGINT
        AS avg_midpoint_salary,
    coalesce(round(min(salary_min) FILTER (salary_midpoint IS NOT NULL)), 0)::BIGINT
        AS min_disclosed_salary,
    coalesce(round(max(salary_max) FILTER (salary_midpoint IS NOT NULL)), 0)::BIGINT
        AS max_disclosed_salary,
    round(100 * count(id) / greatest(max(count(id)) OVER (), 1))::INT AS share_of_top_pct
FROM dim_skill LEFT JOIN mentions USING (skill_name)
GROUP BY skill_name, skill_sk, skill_display_name, skill_category
