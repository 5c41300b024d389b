-- uses: sales
SELECT sell_month, city, count(*) AS sales FROM sales GROUP BY ALL
