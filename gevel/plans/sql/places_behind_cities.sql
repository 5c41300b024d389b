SELECT city, nullif(regexp_extract(url, '/detail/koop/(?:verkocht/)?([^/]+)', 1), '') AS place, count(*) AS listings,
       avg(last_asking_price) AS mean_price, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM listings
WHERE city IS NOT NULL
GROUP BY city, place
