-- uses: checked_messages
SELECT seq, entry.key AS label, listing_id, entry.value AS value
FROM (SELECT seq, listing_id, unnest(leftovers) AS entry FROM checked_messages WHERE reason IS NULL)
