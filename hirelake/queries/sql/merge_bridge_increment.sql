-- uses: postings, postings_at_cutoff
WITH
    earlier AS (
        SELECT id AS posting_sk, unnest(skills) AS skill_name, source_id FROM postings_at_cutoff),
    later AS (SELECT id AS posting_sk, unnest(skills) AS skill_name, source_id FROM postings)
SELECT *, 'delete' AS action FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'insert' FROM (FROM later EXCEPT FROM earlier)
