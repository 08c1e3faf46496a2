-- uses: posting_skills_unnested
SELECT
    md5(skill_name) AS skill_sk,
    skill_name,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(skill_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
        lambda run: upper(run[1]) || run[2:]), ''), '') AS skill_display_name,
    coalesce(category, 'other') AS skill_category
FROM (SELECT DISTINCT skill_name FROM posting_skills_unnested)
LEFT JOIN skill_taxonomy ON skill = skill_name
