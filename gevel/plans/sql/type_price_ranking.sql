-- uses: sales
SELECT city,
       regexp_replace(regexp_extract(listing_type, '^[^(,]*'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS home_type,
       count(*) AS sales, avg(last_asking_price) AS mean_price,
       (row_number() OVER (PARTITION BY city ORDER BY mean_price DESC, home_type))::INTEGER AS price_rank
FROM sales
WHERE listing_type IS NOT NULL
GROUP BY city, home_type
