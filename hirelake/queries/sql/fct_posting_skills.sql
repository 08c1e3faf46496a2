-- uses: mentions
SELECT
    id AS posting_sk,
    md5(skill_name) AS skill_sk,
    md5(company_name) AS company_sk,
    md5(city || '|' || state || '|' || country) AS location_sk,
    date_id, skill_name, list_position(tags, skill_name) AS skill_position
FROM mentions
