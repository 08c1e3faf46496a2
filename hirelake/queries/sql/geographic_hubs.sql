-- uses: postings
SELECT
    city, state, country,
    (row_number() OVER (ORDER BY count(*) DESC, city, state, country))::INT AS rank,
    count(*) AS total_postings,
    round(sum(salary_midpoint) / count(salary_midpoint))::BIGINT AS avg_salary
FROM postings
GROUP BY city, state, country
QUALIFY rank <= 10
