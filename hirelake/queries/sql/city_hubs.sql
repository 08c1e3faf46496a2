-- uses: postings, dim_location
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, p.city, p.country))::INT AS rank,
    min(city_display) AS city, min(country_display) AS country, count(*) AS posting_count,
    coalesce(round(sum(salary_midpoint) / count(salary_midpoint)), 0)::BIGINT AS avg_salary
FROM postings p JOIN dim_location USING (city, state, country)
WHERE p.city <> 'unknown'
GROUP BY p.city, p.country
QUALIFY rank <= 10
