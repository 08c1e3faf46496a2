-- uses: mentions
WITH pairs AS (
    SELECT a.skill_name, b.skill_name AS companion, count(*) AS pair_count
    FROM mentions a JOIN mentions b ON a.id = b.id AND a.skill_name <> b.skill_name
    GROUP BY ALL)
SELECT
    skill_name, companion,
    (row_number() OVER (PARTITION BY skill_name ORDER BY pair_count DESC, companion))::INT AS rank,
    pair_count, skill_postings, 100 * pair_count / skill_postings AS share_pct
FROM pairs
JOIN (SELECT skill_name, count(*) AS skill_postings FROM mentions GROUP BY ALL) USING (skill_name)
QUALIFY rank <= 10
