-- uses: skill_pairs
SELECT
    skill_a, skill_b, (row_number() OVER (ORDER BY pair_count DESC, name_a, name_b))::INT AS rank,
    category_a, category_b, pair_count,
    round(100 * pair_count / (SELECT max(pair_count) FROM skill_pairs))::INT AS share_of_top_pct
FROM skill_pairs
WHERE skill_a ILIKE '%ar%' OR skill_b ILIKE '%ar%'
QUALIFY rank <= 15
