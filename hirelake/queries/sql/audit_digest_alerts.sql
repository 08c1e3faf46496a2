WITH audits AS (
    SELECT
        coalesce(c.run_id, 'N/A') AS run_id, c.executed_at AT TIME ZONE 'UTC' AS executed_at,
        count(*) AS total,
        count(*) FILTER (status = 'PASS') AS passed,
        count(*) FILTER (status = 'WARN') AS warned,
        count(*) FILTER (status = 'FAIL') AS failed,
        string_agg(concat('• [', status, '] ', check_name, ': ', details), chr(10)
                   ORDER BY check_id) AS breakdown
    FROM quality_checks c
    GROUP BY 1, 2)
SELECT
    run_id, executed_at, total, passed, warned, failed,
    CASE WHEN failed > 0 THEN 'QUALITY_FAILURE'
         WHEN warned > 0 THEN 'QUALITY_WARNING'
         ELSE 'QUALITY_PASSED' END AS alert_type,
    CASE WHEN failed > 0 THEN 'CRITICAL' WHEN warned > 0 THEN 'WARN' ELSE 'INFO' END AS severity,
    (failed > 0)::INT AS exit_code,
    (failed + warned > 0)::INT AS strict_exit_code,
    format('Results: {}/{} Passed | {} Warnings | {} Failures', passed, total, warned, failed)
        AS summary,
    breakdown
FROM audits
