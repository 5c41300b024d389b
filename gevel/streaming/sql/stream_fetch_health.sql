-- uses: requests
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, role, count(*) AS requests,
       count(*) FILTER (status = 200) AS status_200, count(*) FILTER (status = 403) AS status_403,
       count(*) FILTER (status = 429) AS status_429, count(*) - count(status) AS no_response,
       count(*) FILTER (captcha) AS captchas, count(*) FILTER (outage) AS outages
FROM requests
GROUP BY ALL
