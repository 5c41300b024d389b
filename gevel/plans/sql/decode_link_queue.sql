-- uses: link_messages
SELECT seq, CASE WHEN members IS NULL THEN 'bad_json' WHEN link IS NULL THEN 'no_url' ELSE 'ok' END AS state,
       members['sender'] AS sender, members['area'] AS area, address AS url,
       string_split(address, '/')[-2] AS listing_id
FROM link_messages
