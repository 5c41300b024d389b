-- uses: sales
SELECT city, (year(building_year) // 10 * 10)::INTEGER AS decade, count(*) AS sales,
       avg(last_asking_price) AS mean_price, avg(surface_area) AS mean_area, avg(sell_duration_days) AS mean_days,
       avg((lower(energy_label) IN ('a', 'a+', 'a++', 'a+++', 'a++++'))::INTEGER) AS class_a_share
FROM sales
GROUP BY ALL
