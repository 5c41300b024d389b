-- uses: message_outcomes
SELECT pushed_at::DATE AS day, count(*) AS messages,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome IN ('already_stored', 'repeat')) AS ignored,
       count(*) FILTER (reason = 'missing_input') AS missing_input,
       count(*) FILTER (reason = 'transform_error') AS transform_error,
       count(*) FILTER (reason = 'invalid_output') AS invalid_output,
       count(reason) / count(*) AS reject_share
FROM message_outcomes
GROUP BY day
