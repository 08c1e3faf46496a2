SELECT
    run_id,
    coalesce(records_passed, 0) + failed AS evaluated,
    CASE WHEN 100 * failed <= 15 * evaluated THEN 'PASS'
         WHEN 100 * failed <= 30 * evaluated THEN 'WARN'
         ELSE 'FAIL' END AS status,
    CASE WHEN evaluated = 0 THEN 0 ELSE round(10000 * failed / evaluated) / 100 END
        AS observed_value,
    15::DOUBLE AS threshold_value
FROM (SELECT *, coalesce(records_failed, 0)::BIGINT AS failed FROM ingest_runs)
