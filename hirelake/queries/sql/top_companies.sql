-- uses: company_figures
SELECT * EXCLUDE (stack), coalesce(array_to_string(stack[:5], ', '), '') AS top_skills
FROM company_figures
WHERE rank <= 10
