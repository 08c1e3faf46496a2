SELECT
    run_id,
    r.started_at AT TIME ZONE 'UTC' AS started_at,
    r.completed_at AT TIME ZONE 'UTC' AS completed_at,
    round((epoch_us(r.completed_at) - epoch_us(r.started_at)) / 1e4) / 100 AS duration_seconds,
    r.status, records_fetched, records_passed, records_failed, records_duped, records_loaded,
    CASE WHEN records_passed::BIGINT + records_failed > 0
         THEN round(1e4 * records_failed / (records_passed::BIGINT + records_failed)) / 100
         ELSE 0 END AS quarantine_failure_rate_pct,
    count(check_id) AS total_checks_run,
    count(*) FILTER (c.status = 'PASS') AS checks_passed,
    count(*) FILTER (c.status = 'WARN') AS checks_warned,
    count(*) FILTER (c.status = 'FAIL') AS checks_failed
FROM ingest_runs r LEFT JOIN quality_checks c USING (run_id)
GROUP BY ALL
