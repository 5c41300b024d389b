-- uses: sales
SELECT listing_id, last_asking_price, surface_area, bedrooms, listing_type, sell_date, neighborhood, offer_since, city,
       energy_label, sell_duration_days::DOUBLE AS sell_duration_days,
       sell_duration_days::DOUBLE * 86400 AS sell_duration_seconds, sell_month
FROM sales
