-- uses: newest_scrapes
SELECT * EXCLUDE (seq),
       CASE WHEN seq IS NULL THEN 'kept'
            WHEN count(*) OVER (PARTITION BY listing_id) = 2 THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM newest_scrapes)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, seq NULLS FIRST) = 1
