SELECT
    check_id, (row_number() OVER (ORDER BY c.executed_at DESC, check_id DESC))::INT AS rank,
    run_id, check_name, check_category, table_name, column_name, status, observed_value,
    threshold_value, details, c.executed_at AT TIME ZONE 'UTC' AS executed_at
FROM quality_checks c
WHERE status IN ('WARN', 'FAIL')
QUALIFY rank <= 10
