-- uses: fct_postings, fct_posting_skills, dim_company, dim_location, dim_date, dim_skill
SELECT
    posting_sk, source_id, company_display_name, city_display, country_display, year_quarter,
    salary_midpoint, coalesce(skills, []) AS skills, coalesce(categories, []) AS categories
FROM fct_postings
LEFT JOIN dim_company USING (company_sk)
LEFT JOIN dim_location USING (location_sk)
LEFT JOIN dim_date USING (date_id)
LEFT JOIN (
    SELECT
        posting_sk,
        list(skill_display_name ORDER BY skill_position) AS skills,
        list_sort(list(DISTINCT skill_category)) AS categories
    FROM fct_posting_skills JOIN dim_skill USING (skill_sk)
    GROUP BY posting_sk
) USING (posting_sk)
