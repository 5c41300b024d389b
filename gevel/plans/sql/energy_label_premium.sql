-- uses: priced_listings, energy_classes
WITH ratios AS (
    SELECT label, label_rank, unit_price / avg(unit_price) OVER (
        PARTITION BY city, neighborhood, year(sell_date)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS ratio
    FROM priced_listings JOIN energy_classes ON lower(energy_label) = label
    WHERE city IS NOT NULL AND neighborhood IS NOT NULL AND sell_date IS NOT NULL
)
SELECT label AS energy_label, label_rank, count(*) AS listings, median(ratio) AS median_ratio
FROM ratios
WHERE ratio IS NOT NULL
GROUP BY ALL
