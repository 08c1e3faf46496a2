WITH
    numbered AS (
        SELECT
            *,
            count(*) FILTER (status NOT IN ('WARN', 'FAIL')) OVER in_order AS recoveries,
            lead(executed_at) OVER in_order AS next_at
        FROM quality_checks
        WINDOW in_order AS (PARTITION BY check_name ORDER BY executed_at, check_id)),
    stretches AS (
        SELECT
            first(check_id ORDER BY executed_at, check_id) AS first_check_id, check_name,
            min(executed_at) AS opened, count(*) AS checks, min(status) AS worst_status,
            last(next_at ORDER BY executed_at, check_id) AS recovered
        FROM numbered
        WHERE status IN ('WARN', 'FAIL')
        GROUP BY check_name, recoveries)
SELECT
    first_check_id, check_name, opened AT TIME ZONE 'UTC' AS opened_at, checks, worst_status,
    recovered AT TIME ZONE 'UTC' AS recovered_at,
    (epoch_us(recovered) - epoch_us(opened)) / 3600e6 AS hours_to_recover
FROM stretches
