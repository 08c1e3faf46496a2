-- uses: postings
WITH
    keyed AS (
        SELECT
            id, source_id, date_id,
            CASE WHEN date_id IS NOT NULL AND trim(title, ' ') <> '' AND company_name <> 'unknown'
                 THEN [lower(trim(title, ' ')), company_name, city, state, country]
                 ELSE [id::VARCHAR] END AS likeness
        FROM postings),
    gaps AS (
        SELECT *, date_id - lag(date_id) OVER (PARTITION BY likeness ORDER BY date_id, id) AS gap
        FROM keyed),
    numbered AS (
        SELECT
            *, count(*) FILTER (gap > 30) OVER (PARTITION BY likeness ORDER BY date_id, id) AS nth
        FROM gaps)
SELECT
    id AS posting_sk, source_id,
    first_value(id) OVER (PARTITION BY likeness, nth ORDER BY date_id, id) AS kept_posting_sk,
    count(*) OVER (PARTITION BY likeness, nth) AS vacancy_size,
    id <> kept_posting_sk AS is_duplicate
FROM numbered
