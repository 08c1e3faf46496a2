WITH load_days AS (
    SELECT
        (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day,
        count(*) AS staged_rows,
        count(*) FILTER (coalesce(len(extracted_skills), 0) = 0) AS zero_skill_rows
    FROM raw_postings
    GROUP BY ALL)
SELECT
    *,
    100 * zero_skill_rows / staged_rows AS zero_pct,
    (SELECT 100 * sum(zero_skill_rows) / sum(staged_rows) FROM load_days e
     WHERE d.load_day - e.load_day BETWEEN 1 AND 28) AS baseline_pct,
    (SELECT 100 * sum(zero_skill_rows) / sum(staged_rows) FROM load_days e
     WHERE e.load_day <= d.load_day) AS cumulative_pct,
    CASE WHEN 100 * zero_skill_rows <= 85 * staged_rows THEN 'PASS' ELSE 'WARN' END AS status
FROM load_days d
