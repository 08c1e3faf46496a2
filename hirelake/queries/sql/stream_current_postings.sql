-- uses: postings
SELECT
    source_id, id AS posting_sk, pull_batch_id AS batch_id, title, company, salary_midpoint,
    loaded_at AT TIME ZONE 'UTC' AS loaded_at, first_loaded_at, versions
FROM postings
JOIN (
    SELECT source_id, min(loaded_at) AT TIME ZONE 'UTC' AS first_loaded_at, count(*) AS versions
    FROM raw_postings
    GROUP BY source_id
) USING (source_id)
