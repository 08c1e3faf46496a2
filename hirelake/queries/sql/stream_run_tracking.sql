WITH
    runs AS (
        SELECT
            run_id,
            count(DISTINCT event_id) FILTER (event_type = 'START') AS starts,
            count(DISTINCT event_id) FILTER (event_type = 'FINISH') AS finishes,
            min(event_at) FILTER (event_type = 'START') AS started
        FROM run_events
        WHERE event_type IN ('START', 'FINISH')
        GROUP BY run_id),
    last_finishes AS (
        SELECT * FROM run_events
        WHERE event_type = 'FINISH'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, event_id DESC) = 1)
SELECT
    run_id, starts, finishes, started AT TIME ZONE 'UTC' AS started_at,
    event_at AT TIME ZONE 'UTC' AS completed_at,
    (epoch_us(event_at) - epoch_us(started)) / 1e6 AS duration_seconds, records_loaded,
    CASE WHEN starts = 0 THEN 'NO_START' WHEN finishes = 0 THEN 'RUNNING' ELSE status END AS outcome
FROM runs LEFT JOIN last_finishes USING (run_id)
