-- uses: price_observations
WITH timeline AS (
    SELECT * FROM price_observations
    UNION ALL SELECT NULL, listing_id, scraped_at, last_asking_price FROM listings
), newer AS (
    SELECT * FROM timeline
    QUALIFY (scraped_at <= max(scraped_at) OVER (
        PARTITION BY listing_id ORDER BY seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT seq, listing_id, scraped_at, lag(price) OVER (PARTITION BY listing_id ORDER BY seq NULLS FIRST) AS old_price,
       price AS new_price
FROM newer
QUALIFY old_price != new_price
