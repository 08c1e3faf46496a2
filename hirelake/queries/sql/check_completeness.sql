-- uses: postings
WITH counts(check_name, total_rows, bad_rows, pass_limit, warn_limit) AS (
    SELECT
        'zero_skills_extraction_rate', count(*),
        count(*) FILTER (coalesce(len(extracted_skills), 0) = 0), 85, 100
    FROM raw_postings
    UNION ALL
    SELECT 'completeness_staging_title', count(*), count(*) FILTER (trim(title, ' ') = ''), 0, 0
    FROM raw_postings
    UNION ALL
    SELECT
        'completeness_staging_company', count(*),
        count(*) FILTER (coalesce(trim(company, ' '), '') = ''), 15, 30
    FROM raw_postings
    UNION ALL
    SELECT 'completeness_marts_date_id', count(*), count(*) FILTER (date_id IS NULL), 0, 0
    FROM postings)
SELECT
    check_name, total_rows, bad_rows,
    CASE WHEN check_name = 'zero_skills_extraction_rate' AND total_rows = 0 THEN 'WARN'
         WHEN 100 * bad_rows <= pass_limit * total_rows THEN 'PASS'
         WHEN 100 * bad_rows <= warn_limit * total_rows THEN 'WARN'
         ELSE 'FAIL' END AS status,
    round(10000 * bad_rows / greatest(total_rows, 1)) / 100 AS observed_value,
    pass_limit::DOUBLE AS threshold_value
FROM counts
