-- uses: requests
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT blocked) OVER in_order AS passed, lead(fetched_at) OVER in_order AS next_at
    FROM requests
    WINDOW in_order AS (PARTITION BY worker ORDER BY fetched_at, request_id)
)
SELECT first(request_id ORDER BY fetched_at, request_id) AS first_request_id, worker, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*) AS requests, last(next_at ORDER BY fetched_at, request_id) AS recovered_at
FROM numbered
WHERE blocked
GROUP BY worker, passed
