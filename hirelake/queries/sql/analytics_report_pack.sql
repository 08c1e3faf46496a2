-- uses: postings, mentions, dim_skill, top_skills, skill_pairs, salary_by_skill, top_companies
WITH lines(report, rank, label, volume, value) AS (
    SELECT 'skills', rank, skill_display_name, total_postings, market_penetration_pct
    FROM top_skills
    UNION ALL
    SELECT
        'categories', row_number() OVER (ORDER BY count(*) DESC, skill_category), skill_category,
        count(*), round(sum(salary_midpoint) / count(salary_midpoint))
    FROM mentions JOIN dim_skill USING (skill_name)
    GROUP BY skill_category
    UNION ALL
    SELECT
        'cooccur', row_number() OVER (ORDER BY pair_count DESC, name_a, name_b),
        skill_a || ' + ' || skill_b, pair_count, NULL
    FROM skill_pairs
    UNION ALL
    SELECT 'salary', rank, skill_display_name, postings_with_salary, avg_midpoint_salary
    FROM salary_by_skill
    UNION ALL
    SELECT 'companies', rank, company_name, active_postings, avg_salary FROM top_companies
    UNION ALL
    SELECT
        'geo', row_number() OVER (ORDER BY count(*) DESC, city, country), city || ', ' || country,
        count(*), round(sum(salary_midpoint) / count(salary_midpoint))
    FROM postings
    GROUP BY city, country)
SELECT * REPLACE (rank::INT AS rank) FROM lines
WHERE report IN ('skills', 'categories') OR rank <= 10
