-- Each named company with its rank, postings, mean pay and skills, the most wanted first.
-- uses: postings, mentions, dim_skill
WITH
    companies AS (
        SELECT
            company_name, (row_number() OVER (ORDER BY count(*) DESC, company_name))::INT AS rank,
            count(*) AS active_postings,
            round(sum(salary_midpoint) / count(salary_midpoint))::BIGINT AS avg_salary
        FROM postings
        WHERE company_name <> 'unknown'
        GROUP BY company_name),
    stacks AS (
        SELECT company_name, list(skill_display_name ORDER BY wanted DESC, skill_name) AS stack
        FROM (SELECT company_name, skill_name, count(*) AS wanted FROM mentions GROUP BY ALL)
        JOIN dim_skill USING (skill_name)
        GROUP BY company_name)
SELECT * FROM companies LEFT JOIN stacks USING (company_name)
