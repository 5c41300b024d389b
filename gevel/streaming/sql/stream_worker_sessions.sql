-- uses: requests
WITH marked AS (
    SELECT *,
           fetched_at > lag(fetched_at) OVER (PARTITION BY worker ORDER BY fetched_at) + INTERVAL 10 MINUTE AS resumes
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY worker ORDER BY fetched_at) AS number FROM marked
)
SELECT worker, min(fetched_at) AS started_at, max(fetched_at) AS last_request_at, count(*) AS requests,
       count(*) FILTER (blocked) AS blocked
FROM numbered
GROUP BY worker, number
