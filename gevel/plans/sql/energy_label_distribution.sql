-- uses: sales, energy_classes
WITH grid AS (
    SELECT label, label_rank, unnest((SELECT list(DISTINCT city) FROM sales)) AS city FROM energy_classes
)
SELECT label AS energy_label, grid.city, label_rank, count(listing_id) AS sales
FROM grid LEFT JOIN sales ON sales.city = grid.city AND lower(sales.energy_label) = label
GROUP BY ALL
