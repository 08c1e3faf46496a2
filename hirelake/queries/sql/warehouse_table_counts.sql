-- uses: dim_date, dim_company, dim_location, dim_skill, fct_postings, fct_posting_skills
SELECT 'staging.ingest_runs' AS table_name, count(*) AS row_count FROM ingest_runs
UNION ALL SELECT 'staging.raw_postings', count(*) FROM raw_postings
UNION ALL SELECT 'marts.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'marts.dim_company', count(*) FROM dim_company
UNION ALL SELECT 'marts.dim_location', count(*) FROM dim_location
UNION ALL SELECT 'marts.dim_skill', count(*) FROM dim_skill
UNION ALL SELECT 'marts.fct_postings', count(*) FROM fct_postings
UNION ALL SELECT 'marts.fct_posting_skills', count(*) FROM fct_posting_skills
