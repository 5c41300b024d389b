-- uses: record_messages
WITH decoded AS (SELECT pushed_at::DATE AS day, members FROM record_messages WHERE members IS NOT NULL),
days AS (SELECT day, count(*) AS total FROM decoded GROUP BY day),
covered AS (
    SELECT day, entry.key AS label, count(*) AS records, count(*) - count(entry.value) AS null_values,
           count(*) / min(total) AS coverage
    FROM (SELECT day, unnest(map_entries(members)) AS entry FROM decoded) JOIN days USING (day)
    GROUP BY ALL
)
SELECT today.*,
       CASE WHEN today.day - 1 IN (SELECT day FROM days) THEN coalesce(yesterday.coverage, 0) END AS previous_coverage,
       min(today.day) OVER (PARTITION BY today.label) AS first_day
FROM covered AS today
LEFT JOIN covered AS yesterday ON yesterday.label = today.label AND yesterday.day = today.day - 1
