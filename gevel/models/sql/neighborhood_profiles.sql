-- The medians by which neighborhoods are segmented.
-- uses: priced_listings
SELECT city, neighborhood, count(*) AS listings, median(unit_price) AS median_per_m2,
       median(surface_area) AS median_area, median(sell_duration_days) AS median_days
FROM priced_listings
WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND sell_duration_days IS NOT NULL
GROUP BY city, neighborhood
HAVING count(*) >= 5
