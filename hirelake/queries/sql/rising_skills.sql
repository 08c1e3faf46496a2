-- uses: postings
WITH
    periods AS (
        SELECT skills, date_id >= DATE '2026-12-01' - 90 AS is_recent
        FROM postings
        WHERE date_id >= DATE '2026-12-01' - 180 AND date_id < DATE '2026-12-01'),
    counts AS (
        SELECT
            skill_name,
            count(*) FILTER (is_recent) AS recent_postings,
            count(*) FILTER (NOT is_recent) AS earlier_postings,
            (SELECT greatest(count(*), 1) FROM periods WHERE is_recent) AS all_recent,
            (SELECT greatest(count(*), 1) FROM periods WHERE NOT is_recent) AS all_earlier
        FROM (SELECT is_recent, unnest(skills) AS skill_name FROM periods)
        GROUP BY skill_name)
SELECT
    skill_name, coalesce(category, 'other') AS skill_category, recent_postings, earlier_postings,
    100 * (recent_postings * all_earlier - earlier_postings * all_recent)
        / (all_recent * all_earlier) AS change_points,
    (row_number() OVER (PARTITION BY skill_category ORDER BY change_points DESC, skill_name))::INT
        AS category_rank
FROM counts LEFT JOIN skill_taxonomy ON skill = skill_name
