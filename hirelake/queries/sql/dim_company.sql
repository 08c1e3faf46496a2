-- uses: staged
SELECT DISTINCT
    md5(company_name) AS company_sk,
    company_name,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(company_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
        lambda run: upper(run[1]) || run[2:]), ''), '') AS company_display_name
FROM staged
WHERE company_name IS NOT NULL
