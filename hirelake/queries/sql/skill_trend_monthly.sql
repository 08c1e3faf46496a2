-- uses: postings, mentions
WITH counts AS (
    SELECT
        skill_name, date_trunc('month', date_id) AS month_start,
        count(*) FILTER (list_contains(skills, skill_name)) AS wanted, count(*) AS total
    FROM (SELECT DISTINCT skill_name FROM mentions WHERE date_id IS NOT NULL)
    JOIN postings ON date_id IS NOT NULL
    GROUP BY ALL)
SELECT
    c.skill_name, strftime(c.month_start, '%Y-%m') AS year_month, c.wanted AS postings,
    c.total AS month_postings, 100 * c.wanted / c.total AS share_pct,
    p.wanted AS previous_postings,
    100 * (c.wanted - p.wanted) / nullif(p.wanted, 0) AS growth_pct
FROM counts c
LEFT JOIN counts p
    ON p.skill_name = c.skill_name AND p.month_start + INTERVAL 1 MONTH = c.month_start
