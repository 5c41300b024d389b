-- Every sale as a point of both scatter charts.
-- uses: sales
SELECT unnest(['price_vs_area', 'price_vs_days']) AS chart, listing_id, unnest([surface_area, sell_duration_days]) AS x,
       last_asking_price, city, listing_type, bedrooms
FROM sales
