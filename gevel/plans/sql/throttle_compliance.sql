-- uses: requests
WITH gaps AS (
    SELECT worker,
           lag(fetched_at) OVER (PARTITION BY worker ORDER BY fetched_at) AS previous,
           date_diff('microsecond', previous, fetched_at) / 1e6 AS gap
    FROM requests
)
SELECT worker, count(*) AS requests, count(*) FILTER (gap < 5) AS short_gaps, min(gap) AS min_gap_seconds,
       median(gap) AS median_gap_seconds
FROM gaps
GROUP BY worker
