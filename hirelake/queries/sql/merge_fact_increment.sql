-- uses: fct_postings, postings_at_cutoff
SELECT
    f.source_id, f.posting_sk, earlier.id AS previous_posting_sk,
    CASE WHEN earlier.id IS NULL THEN 'inserted'
         WHEN earlier.id = f.posting_sk THEN 'kept'
         ELSE 'updated' END AS action,
    f.title, f.company_sk, f.salary_midpoint, f.skill_count, f.loaded_at
FROM fct_postings f LEFT JOIN postings_at_cutoff earlier USING (source_id)
