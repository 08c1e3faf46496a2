-- uses: company_figures
SELECT
    md5(company_name) AS company_sk, company_name, rank, active_postings,
    coalesce(avg_salary, 0) AS avg_salary,
    coalesce(array_to_string(stack[:4], ', '), '') AS top_skills
FROM company_figures
WHERE rank <= 15
