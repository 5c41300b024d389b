-- Each usable link message with the first record of its address that was pushed at or after it.
-- uses: link_messages, record_messages
SELECT asked.seq AS link_seq, asked.pushed_at, answer.seq AS record_seq, answer.pushed_at AS answered_at,
       date_diff('microsecond', asked.pushed_at, answer.pushed_at) / 1e6 AS wait_seconds
FROM link_messages AS asked
ASOF LEFT JOIN (SELECT url, pushed_at, min(seq) AS seq FROM record_messages GROUP BY ALL) AS answer
    ON asked.address = answer.url AND asked.pushed_at <= answer.pushed_at
WHERE asked.link IS NOT NULL
