-- uses: checked_messages
SELECT field,
       (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, raw_value NULLS FIRST))::INTEGER AS value_rank,
       raw_value, count(*) AS messages, count(DISTINCT listing_id) AS listings
FROM (SELECT *, members[field] AS raw_value FROM checked_messages)
WHERE reason = 'transform_error' AND field != 'payload'
GROUP BY field, raw_value
QUALIFY value_rank <= 20
