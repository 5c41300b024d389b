-- The histogram's bin width for each city, and for all cities together under a null city.
-- uses: sales
SELECT city, list_min([
    width FOR width IN flatten([[10 ** power, 2 * 10 ** power, 5 * 10 ** power] FOR power IN range(10)])
    IF floor(highest / width) - floor(lowest / width) < 200
])::BIGINT AS width
FROM (
    SELECT city, min(sell_duration_days) AS lowest, max(sell_duration_days) AS highest FROM sales GROUP BY ROLLUP (city)
)
