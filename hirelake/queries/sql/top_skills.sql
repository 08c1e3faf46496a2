-- uses: postings, mentions, dim_skill
SELECT
    skill_name, (row_number() OVER (ORDER BY count(*) DESC, skill_name))::INT AS rank,
    skill_display_name, skill_category, count(*) AS total_postings,
    round(10000 * count(*) / (SELECT count(*) FROM postings)) / 100 AS market_penetration_pct
FROM mentions JOIN dim_skill USING (skill_name)
GROUP BY skill_name, skill_display_name, skill_category
QUALIFY rank <= 15
