-- uses: normalize_messages, requests
WITH addressed AS (SELECT url AS link, 'https://www.huizen.example' || url AS url FROM seen_links)
SELECT link AS url, count(request_id) OVER (PARTITION BY link) AS attempts, fetched_at AS last_attempt_at,
       status AS last_status
FROM addressed
ANTI JOIN listings USING (url)
ANTI JOIN normalize_messages USING (url)
LEFT JOIN requests USING (url)
QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, request_id DESC) = 1
