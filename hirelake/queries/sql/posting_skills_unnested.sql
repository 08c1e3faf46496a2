-- uses: staged
SELECT id AS posting_sk, source_id, skill_name, place::INT AS skill_position
FROM (SELECT *, unnest(tags) AS skill_name, generate_subscripts(tags, 1) AS place FROM staged)
WHERE skill_name <> ''
