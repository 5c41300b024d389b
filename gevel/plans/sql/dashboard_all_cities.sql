-- uses: sales, days_on_market_histogram, energy_label_distribution
SELECT 'price_trend' AS chart, city, strftime(sell_date, '%Y-%m') AS item, avg(last_asking_price) AS value
FROM sales GROUP BY ALL
UNION ALL SELECT 'days_trend', city, strftime(sell_date, '%Y-%m'), avg(sell_duration_days) FROM sales GROUP BY ALL
UNION ALL SELECT 'monthly_sales', city, strftime(sell_date, '%Y-%m'), count(*) FROM sales GROUP BY ALL
UNION ALL SELECT 'city_price', city, 'all', avg(last_asking_price) FROM sales GROUP BY ALL
UNION ALL SELECT 'days_histogram', city, bin_start::VARCHAR, sales FROM days_on_market_histogram
UNION ALL SELECT 'energy_labels', city, energy_label, sales FROM energy_label_distribution
