SELECT
    id AS posting_sk, source_id, pull_batch_id AS batch_id, title, company AS company_name,
    location_raw, city, state, country, posted_date AT TIME ZONE 'UTC' AS posted_at,
    date_id AS post_date, salary_min, salary_max, description, extracted_skills,
    loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM raw_postings
WHERE source_id IS NOT NULL AND title IS NOT NULL
