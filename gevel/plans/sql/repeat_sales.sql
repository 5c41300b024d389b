-- uses: addressed_listings
WITH home_sales AS (
    SELECT address, sell_date, min(listing_id) AS listing_id, arg_min(last_asking_price, listing_id) AS price
    FROM addressed_listings
    WHERE last_asking_price > 0 AND sell_date IS NOT NULL AND address IS NOT NULL
    GROUP BY ALL
)
SELECT listing_id, lag(listing_id) OVER home AS previous_listing_id, sell_date,
       (sell_date - lag(sell_date) OVER home)::INTEGER AS held_days, price / lag(price) OVER home AS price_ratio
FROM home_sales
WINDOW home AS (PARTITION BY address ORDER BY sell_date)
QUALIFY previous_listing_id IS NOT NULL
