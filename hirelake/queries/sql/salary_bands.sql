-- uses: mentions
SELECT
    skill_name, city, state, country, count(*) AS postings,
    quantile_cont(salary_midpoint::DOUBLE, 0.25) AS p25,
    quantile_cont(salary_midpoint::DOUBLE, 0.50) AS p50,
    quantile_cont(salary_midpoint::DOUBLE, 0.75) AS p75,
    quantile_cont(salary_midpoint::DOUBLE, 0.90) AS p90
FROM mentions
WHERE salary_midpoint IS NOT NULL
GROUP BY ALL
