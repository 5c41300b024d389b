-- The data queue with each payload decoded, and with the values that several statements need.
SELECT *, members['listing_id'] AS listing_id, members['url'] AS url,
       TRY_CAST(regexp_replace(members['Laatste vraagprijs'], '[^0-9]', '', 'g') AS INTEGER) AS last_asking_price,
       CASE WHEN regexp_full_match(members['scraped_at'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(members['scraped_at'], '%Y-%m-%d %H:%M:%S') END AS scraped_at
FROM (
    SELECT seq, pushed_at,
           CASE WHEN json_valid(payload) THEN json_transform(payload, '"MAP(VARCHAR, VARCHAR)"') END AS members
    FROM data_queue
)
