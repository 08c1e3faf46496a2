-- uses: postings, cross_board_duplicates
WITH RECURSIVE
    described AS (
        SELECT kept_posting_sk AS vacancy, description, id, p.source_id
        FROM postings p JOIN cross_board_duplicates ON posting_sk = id),
    links AS (
        SELECT DISTINCT a.vacancy AS here, b.vacancy AS there
        FROM described a JOIN described b USING (description)
        WHERE length(description) >= 100),
    reach(vacancy, reached) AS (
        SELECT vacancy, vacancy FROM described
        UNION
        SELECT vacancy, there FROM reach JOIN links ON here = reached),
    clusters AS (
        SELECT r.vacancy, min(id) AS cluster_id, count(*) AS cluster_size
        FROM reach r JOIN described d ON d.vacancy = reached
        GROUP BY r.vacancy)
SELECT id AS posting_sk, source_id, cluster_id, cluster_size
FROM described JOIN clusters USING (vacancy)
