-- All skills that share a posting, once per pair, in the order of their keys.
-- uses: mentions, dim_skill
WITH described AS (SELECT id, dim_skill.* FROM mentions JOIN dim_skill USING (skill_name))
SELECT
    a.skill_name AS name_a, b.skill_name AS name_b,
    a.skill_display_name AS skill_a, b.skill_display_name AS skill_b,
    a.skill_category AS category_a, b.skill_category AS category_b,
    count(*) AS pair_count
FROM described a JOIN described b ON a.id = b.id AND a.skill_sk < b.skill_sk
GROUP BY ALL
