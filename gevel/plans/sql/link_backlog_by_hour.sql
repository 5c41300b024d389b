-- uses: answered_links
WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(pushed_at)), max(greatest(pushed_at, answered_at)), INTERVAL 1 HOUR
    )) AS hour_start
    FROM answered_links
), pushes AS (
    SELECT date_trunc('hour', pushed_at) AS hour_start, count(*) AS n FROM answered_links GROUP BY ALL
), answers AS (
    SELECT date_trunc('hour', answered_at) AS hour_start, count(*) AS n, avg(wait_seconds) AS mean_wait_seconds
    FROM answered_links GROUP BY ALL
)
SELECT hour_start, coalesce(pushes.n, 0) AS pushed, coalesce(answers.n, 0) AS answered,
       (sum(pushed - answered) OVER (ORDER BY hour_start))::BIGINT AS backlog, mean_wait_seconds
FROM hours LEFT JOIN pushes USING (hour_start) LEFT JOIN answers USING (hour_start)
