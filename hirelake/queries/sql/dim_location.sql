-- uses: staged
SELECT
    md5(city || '|' || state || '|' || country) AS location_sk,
    city, state, country,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(city, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
        lambda run: upper(run[1]) || run[2:]), ''), '') AS city_display,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(state, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
        lambda run: upper(run[1]) || run[2:]), ''), '') AS state_display,
    upper(country) AS country_display,
    min(location_raw) AS location_raw
FROM staged
GROUP BY city, state, country
