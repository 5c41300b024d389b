-- uses: priced_listings
WITH ranked AS (
    SELECT listing_id, city, year(sell_date)::INTEGER AS sale_year, unit_price AS price_per_m2,
           quantile_cont(unit_price, 0.25) OVER market AS q1, quantile_cont(unit_price, 0.75) OVER market AS q3
    FROM priced_listings
    WHERE city IS NOT NULL AND sell_date IS NOT NULL
    WINDOW market AS (PARTITION BY city, year(sell_date))
    QUALIFY count(*) OVER market >= 20
)
SELECT listing_id, city, sale_year, price_per_m2, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence,
       if(price_per_m2 < lower_fence, 'low', 'high') AS side
FROM ranked
WHERE price_per_m2 NOT BETWEEN lower_fence AND upper_fence
