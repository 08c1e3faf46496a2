SELECT DISTINCT
    date_id,
    year(date_id)::INT AS year,
    month(date_id)::INT AS month_num,
    monthname(date_id) AS month_name,
    quarter(date_id)::INT AS quarter,
    week(date_id)::INT AS iso_week,
    dayofweek(date_id)::INT AS day_of_week,
    dayname(date_id) AS day_name,
    strftime(date_id, '%Y-Q') || quarter(date_id) AS year_quarter,
    strftime(date_id, '%Y-%m') AS year_month,
    dayofweek(date_id) IN (0, 6) AS is_weekend
FROM raw_postings
WHERE date_id IS NOT NULL
