-- The first valid message of each listing that isn't stored.
-- uses: normalize_messages
SELECT * FROM normalize_messages ANTI JOIN listings USING (listing_id)
QUALIFY seq = min(seq) OVER (PARTITION BY listing_id)
