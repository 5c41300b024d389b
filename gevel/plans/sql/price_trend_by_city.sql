-- uses: sales
SELECT sell_month, city, avg(last_asking_price) AS mean_price FROM sales GROUP BY ALL
