-- uses: newest_scrapes
WITH cells AS (
    SELECT *
    FROM (
        SELECT listing_id, seq,
               COLUMNS(* EXCLUDE (listing_id, seq, sell_duration_days, scraped_at, url, misc_data))::VARCHAR
        FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM newest_scrapes)
    ) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (listing_id, seq))))
)
SELECT listing_id, field, scraped.seq, kept.text AS stored_value, scraped.text AS scraped_value
FROM cells AS kept JOIN cells AS scraped USING (listing_id, field)
WHERE kept.seq IS NULL AND scraped.seq IS NOT NULL AND kept.text IS DISTINCT FROM scraped.text
