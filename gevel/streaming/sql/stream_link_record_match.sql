-- uses: answered_links
SELECT link_seq, CASE WHEN wait_seconds <= 6 * 3600 THEN record_seq END AS record_seq,
       CASE WHEN wait_seconds <= 6 * 3600 THEN wait_seconds END AS wait_seconds
FROM answered_links
