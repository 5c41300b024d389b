-- uses: scatter_points
SELECT * FROM scatter_points WHERE lower(city) = 'amsterdam'
