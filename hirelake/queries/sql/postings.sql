-- The latest version of each advert.
-- uses: staged
SELECT * FROM staged
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY loaded_at DESC, id DESC) = 1
