WITH offenders(test, table_name, column_name, value) AS (
    SELECT 'not_null', 'load_queue', 'company', '' FROM load_queue WHERE company IS NULL
    UNION ALL
    SELECT 'not_null', 'quality_checks', 'run_id', '' FROM quality_checks WHERE run_id IS NULL
    UNION ALL
    SELECT 'unique', 'load_queue', 'source_id', source_id FROM load_queue
    QUALIFY count(*) OVER (PARTITION BY source_id) > 1
    UNION ALL
    SELECT 'unique', 'run_events', 'event_id', event_id::VARCHAR FROM run_events
    QUALIFY count(*) OVER (PARTITION BY event_id) > 1
    UNION ALL
    SELECT 'accepted_values', 'ingest_runs', 'status', status FROM ingest_runs
    WHERE status NOT IN ('SUCCESS', 'FAILED')
    UNION ALL
    SELECT 'accepted_values', 'quality_checks', 'status', status FROM quality_checks
    WHERE status NOT IN ('PASS', 'WARN', 'FAIL')
    UNION ALL
    SELECT 'relationships', 'load_queue', 'pull_batch_id', pull_batch_id
    FROM load_queue ANTI JOIN ingest_runs ON run_id = pull_batch_id
    UNION ALL
    SELECT 'relationships', 'quality_checks', 'run_id', run_id
    FROM quality_checks ANTI JOIN ingest_runs USING (run_id) WHERE run_id IS NOT NULL
    UNION ALL
    SELECT 'relationships', 'run_alerts', 'run_id', run_id
    FROM run_alerts ANTI JOIN ingest_runs USING (run_id) WHERE run_id IS NOT NULL)
SELECT *, count(*) AS row_count FROM offenders GROUP BY ALL
