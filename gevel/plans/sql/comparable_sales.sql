-- uses: priced_listings
WITH candidates AS (
    SELECT home.listing_id, other.listing_id AS comparable_id,
           abs(home.surface_area - other.surface_area) AS area_difference,
           (home.sell_date - other.sell_date)::INTEGER AS days_earlier, other.last_asking_price AS comparable_price
    FROM priced_listings AS home JOIN priced_listings AS other USING (city, neighborhood, kind)
    WHERE home.sell_date - other.sell_date BETWEEN 1 AND 365
)
SELECT listing_id,
       (row_number() OVER (PARTITION BY listing_id ORDER BY area_difference, days_earlier, comparable_id))::INTEGER
           AS match_rank,
       comparable_id, area_difference, days_earlier, comparable_price
FROM candidates
QUALIFY match_rank <= 5
