WITH shown AS (
    SELECT
        check_id, (row_number() OVER (ORDER BY c.executed_at DESC, check_id DESC))::INT AS rank,
        check_name, check_category, table_name, status, observed_value, threshold_value, details,
        c.executed_at AT TIME ZONE 'UTC' AS executed_at
    FROM quality_checks c
    QUALIFY rank <= 11)
SELECT
    *,
    (SELECT count(*) FROM shown WHERE status = 'PASS')::INT AS pass_count,
    (SELECT count(*) FROM shown WHERE status = 'WARN')::INT AS warn_count,
    (SELECT count(*) FROM shown WHERE status NOT IN ('PASS', 'WARN'))::INT AS fail_count,
    (SELECT round(100 * count(*) FILTER (status = 'PASS') / greatest(count(*), 1)) FROM shown)::INT
        AS pass_pct
FROM shown
