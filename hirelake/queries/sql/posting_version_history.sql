WITH versions AS (
    SELECT
        *, row_number() OVER advert AS number, lag(r) OVER advert AS previous,
        lead(loaded_at) OVER advert AS replaced_at
    FROM raw_postings r
    WINDOW advert AS (PARTITION BY source_id ORDER BY loaded_at, id))
SELECT
    id AS posting_sk, source_id, pull_batch_id AS batch_id, number::INT AS version,
    loaded_at AT TIME ZONE 'UTC' AS valid_from,
    replaced_at AT TIME ZONE 'UTC' AS valid_to,
    replaced_at IS NULL AS is_current,
    list_filter([
        CASE WHEN title IS DISTINCT FROM previous.title THEN 'title' END,
        CASE WHEN company IS DISTINCT FROM previous.company THEN 'company' END,
        CASE WHEN city IS DISTINCT FROM previous.city THEN 'city' END,
        CASE WHEN state IS DISTINCT FROM previous.state THEN 'state' END,
        CASE WHEN country IS DISTINCT FROM previous.country THEN 'country' END,
        CASE WHEN date_id IS DISTINCT FROM previous.date_id THEN 'date_id' END,
        CASE WHEN salary_min IS DISTINCT FROM previous.salary_min THEN 'salary_min' END,
        CASE WHEN salary_max IS DISTINCT FROM previous.salary_max THEN 'salary_max' END,
        CASE WHEN description IS DISTINCT FROM previous.description THEN 'description' END
    ], lambda field: field IS NOT NULL AND number > 1) AS changed_fields
FROM versions
