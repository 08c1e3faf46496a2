-- uses: postings, mentions, dim_company, dim_skill
SELECT
    (SELECT count(*) FROM postings) AS total_postings,
    (SELECT count(*) FROM dim_company WHERE company_name <> 'unknown') AS total_companies,
    (SELECT count(*) FROM dim_skill) AS tracked_skills,
    (SELECT count(*) FROM mentions) AS total_skill_mentions,
    (SELECT coalesce(round(sum(salary_midpoint) / count(salary_midpoint)), 0) FROM postings)::BIGINT
        AS avg_salary,
    round(micros / 360e6) / 10 AS hours_since_last_load,
    coalesce(micros <= 24 * 3600e6, false) AS sla_healthy
FROM (
    SELECT epoch_us(TIMESTAMP '2026-12-01 12:00:00') - epoch_us(max(loaded_at)) AS micros
    FROM raw_postings)
