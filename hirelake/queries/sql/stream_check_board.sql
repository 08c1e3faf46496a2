SELECT
    check_name, (executed_at AT TIME ZONE 'UTC')::DATE AS check_day, count(*) AS total,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warned,
    count(*) FILTER (status = 'FAIL') AS failed,
    100 * passed / total AS pass_pct,
    last(status ORDER BY executed_at, check_id) AS latest_status,
    last(observed_value ORDER BY executed_at, check_id) AS latest_value
FROM quality_checks
GROUP BY 1, 2
