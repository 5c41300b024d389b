-- What the writer makes of every message.
-- uses: checked_messages
SELECT seq, pushed_at, listing_id, reason,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN listing_id IN (SELECT listing_id FROM listings) THEN 'already_stored'
            WHEN seq = min(seq) OVER (PARTITION BY listing_id, reason) THEN 'inserted'
            ELSE 'repeat' END AS outcome
FROM checked_messages
