SELECT
    run_id, status, records_loaded, coalesce(batch_rows, 0) AS staged_rows,
    CASE WHEN status IS NULL THEN 'unlogged'
         WHEN status <> 'SUCCESS' AND staged_rows > 0 THEN 'leftover_rows'
         WHEN status <> 'SUCCESS' THEN 'not_loaded'
         WHEN records_fetched IS NULL OR records_passed IS NULL OR records_failed IS NULL
           OR records_duped IS NULL OR records_loaded IS NULL THEN 'missing_counts'
         WHEN records_loaded <> staged_rows THEN 'load_mismatch'
         WHEN records_fetched = records_passed::BIGINT + records_failed
          AND records_passed = records_duped::BIGINT + records_loaded THEN 'ok'
         ELSE 'unbalanced' END AS finding
FROM ingest_runs
FULL JOIN (
    SELECT pull_batch_id AS run_id, count(*) AS batch_rows FROM raw_postings GROUP BY ALL
) USING (run_id)
