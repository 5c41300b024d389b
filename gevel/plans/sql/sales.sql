-- The complete listings of the dashboard's cities, with their month of sale.
SELECT *, date_trunc('month', sell_date)::DATE AS sell_month
FROM listings
WHERE last_asking_price IS NOT NULL AND surface_area IS NOT NULL AND sell_duration_days IS NOT NULL
  AND sell_date IS NOT NULL AND offer_since IS NOT NULL AND energy_label IS NOT NULL
  AND city IN ('Amsterdam', 'Rotterdam', 'Den', 'Groningen', 'Tilburg', 'Eindhoven', 'Utrecht')
