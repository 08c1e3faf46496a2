-- uses: mentions
WITH described AS (
    SELECT
        id, salary_midpoint, nullif(company_name, 'unknown') AS employer,
        coalesce(category, 'other') AS kind, country AS land,
        coalesce(strftime(date_id, '%Y-Q') || quarter(date_id), 'undated') AS period
    FROM mentions LEFT JOIN skill_taxonomy ON skill = skill_name)
SELECT
    coalesce(kind, 'ALL') AS skill_category, coalesce(land, 'ALL') AS country,
    coalesce(period, 'ALL') AS year_quarter, sum(tags)::BIGINT AS mentions, count(*) AS postings,
    count(DISTINCT employer) AS companies, avg(salary_midpoint) AS avg_salary
FROM (
    SELECT *, count(*) AS tags FROM described
    GROUP BY id, salary_midpoint, employer, CUBE (kind, land, period))
GROUP BY kind, land, period
