SELECT entry.key AS label, entry.value AS value, count(*) AS listings, avg(last_asking_price) AS mean_price,
       avg(sell_duration_days) AS mean_days
FROM (
    SELECT *, unnest(map_entries(json_transform(misc_data, '"MAP(VARCHAR, VARCHAR)"'))) AS entry
    FROM listings WHERE json_valid(misc_data)
)
GROUP BY ALL
