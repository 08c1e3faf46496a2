-- uses: postings, mentions
WITH
    holders AS (SELECT skill_name, list(id) AS ids FROM mentions GROUP BY ALL),
    counts AS (
        SELECT
            x.skill_name AS skill_a, y.skill_name AS skill_b, len(x.ids) AS a, len(y.ids) AS b,
            len(list_intersect(x.ids, y.ids)) AS c, (SELECT count(*) FROM postings)::DOUBLE AS n
        FROM holders x JOIN holders y ON x.skill_name < y.skill_name)
SELECT
    skill_a, skill_b, a AS postings_a, b AS postings_b, c AS pair_count, n * c / (a * b) AS lift,
    (n * c - a * b) / nullif(sqrt(a * (n - a) * b * (n - b)), 0) AS correlation
FROM counts
