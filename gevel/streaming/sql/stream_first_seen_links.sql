-- uses: link_messages
SELECT link AS url, seq, pushed_at, members['sender'] AS sender, members['area'] AS area
FROM link_messages
WHERE link IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY link)
