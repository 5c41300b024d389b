SELECT city, year(sell_date)::INTEGER AS sale_year, count(*) AS listings, sum(last_asking_price)::BIGINT AS price_sum,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM listings
GROUP BY ALL
