WITH first_loads AS (
    SELECT loaded_at, (epoch_us(loaded_at) - epoch_us(posted_date)) / 3600e6 AS lag_hours
    FROM raw_postings
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY loaded_at, id) = 1)
SELECT
    strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS year_month,
    count(*) AS adverts,
    count(*) FILTER (lag_hours IS NULL) AS undated,
    count(*) FILTER (lag_hours < 0) AS ahead,
    count(*) FILTER (lag_hours > 168) AS late,
    median(lag_hours) AS median_lag_hours,
    max(lag_hours) AS max_lag_hours
FROM first_loads
GROUP BY ALL
