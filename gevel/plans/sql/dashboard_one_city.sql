-- uses: sales, bin_widths, dashboard_all_cities, type_price_ranking, neighborhood_price_ranking
SELECT chart, item, value
FROM (
    SELECT * FROM dashboard_all_cities WHERE chart NOT IN ('city_price', 'days_histogram')
    UNION ALL SELECT 'type_price', city, home_type, mean_price FROM type_price_ranking
    UNION ALL SELECT 'neighborhood_price', city, neighborhood, mean_price FROM neighborhood_price_ranking
    UNION ALL SELECT 'days_histogram', city, (floor(sell_duration_days / width)::BIGINT * width)::VARCHAR, count(*)
    FROM sales JOIN bin_widths USING (city) GROUP BY ALL
)
WHERE city = 'Tilburg'
UNION ALL SELECT chart, city, value FROM dashboard_all_cities WHERE chart = 'city_price'
