-- uses: message_outcomes
SELECT seq, CASE WHEN reason IS NULL THEN listing_id END AS listing_id, outcome FROM message_outcomes
