-- uses: postings
WITH compared AS (
    SELECT
        skills, [city, state, country] AS place, salary_midpoint::DOUBLE AS pay,
        median(salary_midpoint::DOUBLE) OVER in_place AS place_pay
    FROM postings
    WHERE salary_midpoint > 0
    WINDOW in_place AS (PARTITION BY city, state, country)
    QUALIFY count(*) OVER in_place >= 5)
SELECT
    skill_name, count(*) AS postings, count(DISTINCT place) AS places,
    median(pay) AS median_salary, median(pay / place_pay) AS pay_index
FROM (SELECT *, unnest(skills) AS skill_name FROM compared)
GROUP BY skill_name
