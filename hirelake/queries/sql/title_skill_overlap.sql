-- uses: postings, mentions
WITH
    titles AS (
        SELECT lower(trim(title, ' ')) AS job, count(*) AS tagged FROM postings
        WHERE len(skills) > 0 AND job <> ''
        GROUP BY job
        HAVING tagged >= 5),
    profiles AS (
        SELECT job, skill_name, count(*) AS weight
        FROM mentions JOIN titles ON job = lower(trim(title, ' '))
        GROUP BY ALL),
    scaled AS (SELECT *, sum(weight * weight) OVER (PARTITION BY job) AS square FROM profiles),
    pairs AS (
        SELECT
            a.job, b.job AS similar_title,
            round(sum(a.weight * b.weight) / sqrt(min(a.square * b.square)), 6) AS similarity
        FROM scaled a JOIN scaled b ON a.skill_name = b.skill_name AND a.job <> b.job
        GROUP BY ALL)
SELECT
    job AS title, similar_title,
    (row_number() OVER (PARTITION BY job ORDER BY similarity DESC, similar_title))::INT AS rank,
    tagged AS postings, similarity
FROM pairs JOIN titles USING (job)
WHERE similarity > 0
QUALIFY rank <= 3
