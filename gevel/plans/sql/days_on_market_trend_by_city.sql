-- uses: sales
SELECT sell_month, city, avg(sell_duration_days) AS mean_days FROM sales GROUP BY ALL
