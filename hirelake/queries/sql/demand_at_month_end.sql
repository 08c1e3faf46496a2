-- uses: staged
WITH
    loads AS (SELECT *, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS loaded_in FROM staged),
    snapshots AS (
        SELECT year_month, skills
        FROM (SELECT DISTINCT loaded_in AS year_month FROM loads)
        JOIN loads ON loaded_in <= year_month
        QUALIFY row_number() OVER (
            PARTITION BY year_month, source_id ORDER BY loaded_at DESC, id DESC) = 1),
    totals AS (SELECT year_month, count(*) AS total_postings FROM snapshots GROUP BY ALL)
SELECT
    year_month, skill_name, count(*) AS postings, total_postings,
    round(10000 * count(*) / total_postings) / 100 AS market_penetration_pct
FROM (SELECT year_month, unnest(skills) AS skill_name FROM snapshots)
JOIN totals USING (year_month)
GROUP BY year_month, skill_name, total_postings
