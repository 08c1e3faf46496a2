SELECT
    f.run_id, f.audited_at AT TIME ZONE 'UTC' AS executed_at, failed_checks, alert_id, channel,
    (epoch_us(sent_at) - epoch_us(audited_at)) / 1e6 AS delay_seconds
FROM (
    SELECT run_id, executed_at AS audited_at, count(*) AS failed_checks
    FROM quality_checks
    WHERE status = 'FAIL' AND run_id IS NOT NULL
    GROUP BY ALL
) f
LEFT JOIN run_alerts a ON a.run_id = f.run_id AND sent_at >= audited_at
QUALIFY row_number() OVER (PARTITION BY f.run_id, audited_at ORDER BY sent_at, alert_id) = 1
