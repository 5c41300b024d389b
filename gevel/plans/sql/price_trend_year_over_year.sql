-- uses: sales
WITH calendar AS (
    SELECT city, unnest(generate_series(min(sell_month), max(sell_month), INTERVAL 1 MONTH))::DATE AS sell_month
    FROM sales GROUP BY city
), months AS (
    SELECT city, sell_month, count(listing_id) AS sales, avg(last_asking_price) AS mean_price
    FROM calendar LEFT JOIN sales USING (city, sell_month) GROUP BY ALL
)
SELECT this.*,
       (SELECT avg(last_asking_price) FROM sales
        WHERE city = this.city AND sell_month BETWEEN this.sell_month - INTERVAL 11 MONTH AND this.sell_month
       ) AS trailing_mean_price,
       this.mean_price / nullif(earlier.mean_price, 0) AS year_ratio
FROM months AS this
LEFT JOIN months AS earlier ON earlier.city = this.city AND earlier.sell_month = this.sell_month - INTERVAL 12 MONTH
