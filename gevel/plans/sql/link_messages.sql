-- The link queue with each payload decoded; members is null unless the payload is a JSON object.
SELECT *, members['url'] AS link, 'https://www.huizen.example' || members['url'] AS address
FROM (
    SELECT seq, pushed_at,
           CASE WHEN json_valid(payload) THEN json_transform(payload, '"MAP(VARCHAR, VARCHAR)"') END AS members
    FROM link_queue
)
