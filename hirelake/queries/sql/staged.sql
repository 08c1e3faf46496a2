-- Every staged row with canonical names, its distinct skills and the middle of its pay range.
SELECT
    * REPLACE (
        coalesce(lower(trim(city, ' ')), 'unknown') AS city,
        coalesce(lower(trim(state, ' ')), 'unknown') AS state,
        coalesce(lower(trim(country, ' ')), 'unknown') AS country),
    nullif(lower(trim(company, ' ')), '') AS company_name,
    list_transform(coalesce(extracted_skills, []), lambda tag: lower(trim(tag, ' '))) AS tags,
    list_sort(list_distinct(list_filter(tags, lambda tag: tag <> ''))) AS skills,
    ((salary_min + salary_max) * 0.5)::DECIMAL(13, 3) AS salary_midpoint
FROM raw_postings
