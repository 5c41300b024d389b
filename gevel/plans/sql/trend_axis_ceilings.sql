-- uses: price_trend_by_city, days_on_market_trend_by_city
SELECT coalesce(city, 'Alle') AS selection, max(mean_price) * 1.1 AS price_ceiling, max(mean_days) * 1.1 AS days_ceiling
FROM price_trend_by_city JOIN days_on_market_trend_by_city USING (sell_month, city)
GROUP BY ROLLUP (city)
HAVING count(*) > 0
