-- uses: run_health
SELECT
    run_id, (row_number() OVER (ORDER BY started_at DESC, run_id DESC))::INT AS rank,
    started_at::DATE AS run_date, duration_seconds, records_fetched, records_loaded, records_duped,
    quarantine_failure_rate_pct, checks_passed, checks_warned, checks_failed, status
FROM run_health
QUALIFY rank <= 5
