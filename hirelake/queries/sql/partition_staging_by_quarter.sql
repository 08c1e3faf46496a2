SELECT
    coalesce(strftime(date_id, '%Y-Q') || quarter(date_id), 'undated') AS year_quarter,
    date_trunc('quarter', date_id)::DATE AS range_start,
    (date_trunc('quarter', date_id) + INTERVAL 3 MONTH)::DATE AS range_end,
    min(date_id) AS first_date,
    max(date_id) AS last_date,
    count(*) AS row_count,
    count(DISTINCT source_id) AS adverts
FROM raw_postings
GROUP BY ALL
