-- uses: skill_explorer
WITH answers AS (
    SELECT 1 AS request, -avg_midpoint_salary AS sort_value, * FROM skill_explorer
    WHERE skill_category = 'language'
    UNION ALL
    SELECT 2, posting_count, * FROM skill_explorer
    WHERE skill_display_name ILIKE '%ar%' OR skill_category ILIKE '%ar%'
    UNION ALL
    SELECT 3, 0, * FROM skill_explorer
    WHERE skill_category = 'platform' AND skill_display_name ILIKE '%ar%'
    UNION ALL
    SELECT 4, -posting_count, * FROM skill_explorer
    WHERE skill_display_name ILIKE '%q%' OR skill_category ILIKE '%q%')
SELECT
    request, skill_name,
    (row_number() OVER (PARTITION BY request ORDER BY sort_value, skill_name))::INT AS rank,
    skill_category, posting_count, market_penetration_pct, avg_midpoint_salary
FROM answers
