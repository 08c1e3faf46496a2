-- One row per posting and skill.
-- uses: postings
SELECT *, unnest(skills) AS skill_name FROM postings
