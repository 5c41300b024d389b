-- uses: requests
SELECT worker, role, count(*) AS pages, count(*) FILTER (status = 200) AS status_200,
       count(*) FILTER (status = 403) AS status_403, count(*) FILTER (status = 429) AS status_429,
       count(*) FILTER (captcha) AS captchas, CASE WHEN role = 'crawler' THEN count(*) FILTER (outage) END AS outages
FROM requests
GROUP BY worker, role
