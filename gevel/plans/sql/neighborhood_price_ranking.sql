-- uses: sales
SELECT city, neighborhood, count(*) AS sales, avg(last_asking_price) AS mean_price,
       (row_number() OVER (PARTITION BY city ORDER BY mean_price DESC, neighborhood))::INTEGER AS price_rank
FROM sales
WHERE neighborhood IS NOT NULL
GROUP BY city, neighborhood
