-- uses: postings
WITH
    named AS (
        SELECT
            *, count(*) OVER (PARTITION BY city, state, country) AS place_postings,
            count(*) OVER () AS all_postings
        FROM postings
        WHERE city NOT IN ('', 'unknown')),
    counts AS (
        SELECT city, state, country, skill_name, count(*) AS wanted, place_postings, all_postings
        FROM (SELECT *, unnest(skills) AS skill_name FROM named)
        GROUP BY ALL),
    compared AS (
        SELECT
            *,
            wanted * all_postings / (place_postings * sum(wanted) OVER (PARTITION BY skill_name))
                AS concentration
        FROM counts)
SELECT
    city, state, country, skill_name,
    (row_number() OVER (
        PARTITION BY city, state, country ORDER BY concentration DESC, skill_name))::INT AS rank,
    wanted AS postings, place_postings, concentration
FROM compared
WHERE wanted >= 5
QUALIFY rank <= 3
