-- uses: postings
SELECT
    id AS posting_sk, source_id, pull_batch_id AS batch_id, title,
    md5(company_name) AS company_sk,
    md5(city || '|' || state || '|' || country) AS location_sk,
    date_id, posted_date AT TIME ZONE 'UTC' AS posted_at, salary_min, salary_max, salary_midpoint,
    len(tags)::INT AS skill_count, description, loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM postings
