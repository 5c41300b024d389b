-- uses: link_messages, record_messages
WITH sightings (url, step) AS (
    SELECT 'https://www.huizen.example' || url, 'seen' FROM seen_links
    UNION ALL SELECT address, 'queued' FROM link_messages
    UNION ALL SELECT url, 'fetched' FROM fetch_log
    UNION ALL SELECT url, 'fetched' FROM detail_pages
    UNION ALL SELECT url, 'scraped' FROM record_messages
    UNION ALL SELECT url, 'stored' FROM listings
)
SELECT 'seen' IN steps AS seen, 'queued' IN steps AS queued, 'fetched' IN steps AS fetched,
       'scraped' IN steps AS scraped, 'stored' IN steps AS stored, count(*) AS addresses
FROM (SELECT url, list(DISTINCT step) AS steps FROM sightings GROUP BY url)
WHERE starts_with(url, 'https://www.huizen.example/detail/')
GROUP BY ALL
