WITH
    history AS (
        SELECT r.run_id, coalesce(r.records_loaded, 0)::BIGINT AS loaded, h.records_loaded AS volume
        FROM ingest_runs r
        LEFT JOIN ingest_runs h ON h.status = 'SUCCESS' AND h.started_at < r.started_at
        QUALIFY row_number() OVER (
            PARTITION BY r.run_id ORDER BY h.started_at DESC, h.run_id DESC) <= 10),
    baselines AS (
        SELECT
            run_id, loaded, count(volume)::INT AS baseline_runs, avg(volume) AS baseline_mean,
            greatest(4 * sum(volume) / count(volume), 50) AS floor_in_tenths
        FROM history
        GROUP BY ALL)
SELECT
    run_id, baseline_runs, baseline_mean,
    CASE WHEN 10 * loaded >= floor_in_tenths THEN 'PASS'
         WHEN baseline_runs = 0 OR loaded > 0 THEN 'WARN'
         ELSE 'FAIL' END AS status,
    loaded::DOUBLE AS observed_value,
    round(floor_in_tenths) / 10 AS threshold_value
FROM baselines
