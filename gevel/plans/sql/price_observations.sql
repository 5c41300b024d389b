-- The messages that tell a listing's price at some time.
-- uses: record_messages
SELECT seq, listing_id, scraped_at, last_asking_price AS price
FROM record_messages
WHERE listing_id IS NOT NULL AND scraped_at IS NOT NULL AND last_asking_price IS NOT NULL
