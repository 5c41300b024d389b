-- uses: addressed_listings
WITH RECURSIVE keyed AS (
    SELECT listing_id, address, nullif(regexp_extract(url, '(?s)^(.*)/' || regexp_escape(listing_id), 1), '') AS folder
    FROM addressed_listings
), stars AS (
    SELECT listing_id, min(listing_id) OVER (PARTITION BY address) AS hub FROM keyed WHERE address IS NOT NULL
    UNION SELECT listing_id, min(listing_id) OVER (PARTITION BY folder) FROM keyed WHERE folder IS NOT NULL
), links AS (
    SELECT listing_id, hub AS neighbor FROM stars UNION SELECT hub, listing_id FROM stars
), reach (listing_id, origin) AS (
    SELECT listing_id, listing_id FROM keyed
    UNION SELECT neighbor, origin FROM reach JOIN links USING (listing_id) WHERE origin < neighbor
)
SELECT listing_id, min(origin) AS home_id, count(*) OVER (PARTITION BY min(origin)) AS home_listings
FROM reach
GROUP BY listing_id
