WITH
    loads AS (
        SELECT
            coalesce(query_term, 'unknown') AS query_term,
            coalesce(country_code, 'unknown') AS country_code,
            epoch_us(completed_at) AS done,
            epoch_us(TIMESTAMP '2026-12-01 12:00:00') AS as_of
        FROM ingest_runs
        WHERE status = 'SUCCESS' AND records_loaded > 0 AND done <= as_of),
    gaps AS (
        SELECT *, (coalesce(lead(done) OVER feed, as_of) - done) / 3600e6 AS gap
        FROM loads
        WINDOW feed AS (PARTITION BY query_term, country_code ORDER BY done))
SELECT
    query_term, country_code, count(*) AS loads,
    count(*) FILTER (gap > 24 AND gap <= 36) AS warn_gaps,
    count(*) FILTER (gap > 36) AS fail_gaps,
    max(gap) AS longest_gap_hours,
    sum(greatest(gap - 24, 0)) AS stale_hours
FROM gaps
GROUP BY ALL
