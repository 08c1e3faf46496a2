-- With one point per posting, 100 or 0, an ordinary regression weighs each week by its postings.
-- uses: postings, mentions
WITH
    points AS (
        SELECT
            country, skill_name, date_trunc('week', date_id)::DATE AS monday,
            (monday - DATE '2026-01-05') / 7 AS x,
            100 * list_contains(skills, skill_name)::INT AS y
        FROM (SELECT DISTINCT country, skill_name FROM mentions WHERE date_id IS NOT NULL)
        JOIN postings USING (country)
        WHERE date_id IS NOT NULL),
    lines AS (
        SELECT
            country, skill_name, count(DISTINCT monday)::INT AS weeks,
            CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS rise,
            max(monday) + 91 AS forecast_week, avg(y) AS mean_share, max(x) + 13 - avg(x) AS run
        FROM points
        GROUP BY country, skill_name)
SELECT
    country, skill_name, weeks, round(rise, 6) AS slope, forecast_week,
    least(greatest(mean_share + rise * run, 0), 100) AS forecast_share_pct
FROM lines
