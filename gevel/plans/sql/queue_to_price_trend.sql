-- uses: sales, inserted_listings
SELECT date_trunc('month', sell_date)::DATE AS sell_month, city, count(*) AS sales, count(seq) AS new_sales,
       avg(last_asking_price) AS mean_price
FROM (SELECT * EXCLUDE (sell_month) FROM sales UNION ALL BY NAME SELECT * FROM inserted_listings)
WHERE city IN ('Amsterdam', 'Rotterdam', 'Den', 'Groningen', 'Tilburg', 'Eindhoven', 'Utrecht')
GROUP BY ALL
