-- uses: requests
SELECT role, status, count(*) AS requests FROM requests WHERE status IN (200, 403, 429) GROUP BY ALL
