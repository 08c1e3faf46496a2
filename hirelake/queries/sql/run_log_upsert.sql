WITH
    opened AS (
        SELECT * FROM ingest_runs
        UNION ALL BY NAME
        SELECT
            run_id, event_at AS started_at, query_term, country_code, page_number,
            'RUNNING' AS status
        FROM run_events
        WHERE event_type = 'START' AND run_id NOT IN (SELECT run_id FROM ingest_runs)
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) = 1),
    finishes AS (
        SELECT * FROM run_events
        WHERE event_type = 'FINISH'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1),
    run_log AS (
        SELECT * FROM opened ANTI JOIN finishes USING (run_id)
        UNION ALL
        SELECT
            run_id, o.started_at, f.event_at, o.query_term, o.country_code, o.page_number,
            f.records_fetched, f.records_passed, f.records_failed, f.records_duped,
            f.records_loaded, f.status, f.error_message
        FROM opened o JOIN finishes f USING (run_id))
SELECT * REPLACE (
    started_at AT TIME ZONE 'UTC' AS started_at, completed_at AT TIME ZONE 'UTC' AS completed_at)
FROM run_log
