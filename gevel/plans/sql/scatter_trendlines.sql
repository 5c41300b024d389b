-- uses: scatter_points
SELECT city, chart, count(*) AS sales,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT *, last_asking_price AS y FROM scatter_points)
GROUP BY city, chart
