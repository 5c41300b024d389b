-- uses: priced_listings
WITH members AS (
    SELECT unnest(['all', 'city', 'neighborhood', 'postcode_area']) AS level, unnest(['all', city, city, city]) AS town,
           unnest(['all', 'all', neighborhood, nullif(regexp_extract(postcode, '^[0-9]{4}'), '')]) AS place,
           last_asking_price, surface_area, unit_price
    FROM priced_listings
    WHERE city IS NOT NULL
)
SELECT level, town AS city, place, count(*) AS listings, median(unit_price) AS median_per_m2,
       sum(last_asking_price) / sum(surface_area) AS pooled_per_m2
FROM members
WHERE place IS NOT NULL
GROUP BY ALL
