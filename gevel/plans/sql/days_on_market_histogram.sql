-- uses: sales, bin_widths
SELECT floor(sell_duration_days / width)::BIGINT * width AS bin_start, city, bin_start + min(width) AS bin_end,
       count(*) AS sales
FROM (SELECT *, (SELECT width FROM bin_widths WHERE city IS NULL) AS width FROM sales)
GROUP BY bin_start, city
