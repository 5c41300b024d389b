WITH spells AS (
    SELECT city, date_trunc('month', offer_since) AS offered_in, date_trunc('month', sell_date) AS sold_in
    FROM listings WHERE city IS NOT NULL AND sell_date >= offer_since
), calendar AS (
    SELECT city, unnest(generate_series(min(offered_in), max(sold_in), INTERVAL 1 MONTH))::DATE AS month_start
    FROM spells GROUP BY city
)
SELECT city, month_start, count(*) FILTER (offered_in = month_start) AS offered,
       count(*) FILTER (sold_in = month_start) AS sold,
       count(*) FILTER (offered_in <= month_start AND sold_in > month_start) AS on_market,
       on_market / nullif(sold, 0) AS months_of_supply
FROM calendar JOIN spells USING (city)
GROUP BY city, month_start
