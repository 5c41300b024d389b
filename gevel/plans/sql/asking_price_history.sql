-- uses: price_observations
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at, seq) AS changed
    FROM price_observations
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY listing_id ORDER BY scraped_at, seq))::INTEGER AS version
    FROM marked
)
SELECT listing_id, version, price, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to, count(*) AS observations
FROM numbered
GROUP BY listing_id, version, price
