-- uses: skill_pairs
SELECT
    skill_a, skill_b, (row_number() OVER (ORDER BY pair_count DESC, name_a, name_b))::INT AS rank,
    category_a, category_b, pair_count,
    round(100 * pair_count / max(pair_count) OVER ())::INT AS share_of_top_pct
FROM skill_pairs
WHERE pair_count >= 2
QUALIFY rank <= 15
