-- The latest version of each advert as of the default cutoff of the incremental merges.
-- uses: staged
SELECT * FROM staged
WHERE loaded_at < TIMESTAMPTZ '2026-09-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY loaded_at DESC, id DESC) = 1
