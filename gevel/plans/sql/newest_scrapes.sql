-- Each listing's newest valid message.
-- uses: normalize_messages
SELECT * FROM normalize_messages
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, seq DESC) = 1
