-- uses: checked_messages
SELECT seq, listing_id, title, last_asking_price, surface_area, bedrooms, total_rooms, listing_type, sell_date,
       offer_since, sell_duration_days, city, postcode, neighborhood, energy_label, building_year, scraped_at, url,
       misc_data
FROM checked_messages
WHERE reason IS NULL
