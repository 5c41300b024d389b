-- uses: checked_messages
SELECT seq, listing_id, reason, field FROM checked_messages WHERE reason IS NOT NULL
