-- uses: company_figures
SELECT
    company_name, active_postings, coalesce(avg_salary, 0) AS avg_salary,
    coalesce(array_to_string(stack[:4], ', '), '') AS top_skills
FROM company_figures
WHERE company_name ILIKE '%fen%' OR top_skills ILIKE '%fen%'
