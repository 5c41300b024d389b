-- uses: sales
SELECT sell_month, city, count(*) AS sales, avg(last_asking_price) AS mean_price, avg(sell_duration_days) AS mean_days
FROM sales
WHERE city = 'Tilburg'
GROUP BY ALL
