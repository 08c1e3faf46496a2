-- uses: postings
WITH
    failed AS (SELECT run_id AS pull_batch_id FROM ingest_runs WHERE status = 'FAILED'),
    remaining AS (
        SELECT source_id, first(id ORDER BY loaded_at DESC, id DESC) AS remaining_id
        FROM raw_postings ANTI JOIN failed USING (pull_batch_id)
        GROUP BY source_id)
SELECT id, pull_batch_id, source_id, id IN (SELECT id FROM postings) AS was_current, remaining_id
FROM raw_postings SEMI JOIN failed USING (pull_batch_id) LEFT JOIN remaining USING (source_id)
