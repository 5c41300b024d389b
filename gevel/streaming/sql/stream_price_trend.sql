-- uses: normalize_messages
SELECT date_trunc('month', sell_date)::DATE AS sell_month, city, count(*) AS sales,
       avg(last_asking_price) AS mean_price, avg(sell_duration_days) AS mean_days
FROM (SELECT * FROM normalize_messages QUALIFY seq = min(seq) OVER (PARTITION BY listing_id))
WHERE city IN ('Amsterdam', 'Rotterdam', 'Den', 'Groningen', 'Tilburg', 'Eindhoven', 'Utrecht')
GROUP BY ALL
