-- uses: postings
WITH
    loads(check_name, table_name, last_load) AS (
        SELECT 'freshness_staging_raw_postings', 'staging.raw_postings', max(loaded_at)
        FROM raw_postings
        UNION ALL
        SELECT 'freshness_marts_fct_postings', 'marts.fct_postings', max(loaded_at) FROM postings),
    ages AS (
        SELECT *, epoch_us(TIMESTAMP '2026-12-01 12:00:00') - epoch_us(last_load) AS micros
        FROM loads)
SELECT
    check_name, table_name, last_load AT TIME ZONE 'UTC' AS last_loaded_at,
    CASE WHEN micros <= 24 * 3600e6 THEN 'PASS'
         WHEN micros <= 36 * 3600e6 THEN 'WARN'
         ELSE 'FAIL' END AS status,
    round(micros / 36e6) / 100 AS observed_value,
    24::DOUBLE AS threshold_value
FROM ages
