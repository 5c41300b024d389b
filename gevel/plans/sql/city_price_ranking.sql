-- uses: sales
SELECT city, count(*) AS sales, avg(last_asking_price) AS mean_price,
       (row_number() OVER (ORDER BY mean_price DESC, city))::INTEGER AS price_rank
FROM sales
GROUP BY city
