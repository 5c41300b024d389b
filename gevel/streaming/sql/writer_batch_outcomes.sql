-- uses: checked_messages
WITH batches AS (
    SELECT if(('0x' || md5(seq::VARCHAR)[:7])::INTEGER % 2 = 0, 'Writer-a', 'Writer-b') AS writer,
           pushed_at::DATE AS day, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS size
    FROM checked_messages WHERE reason IS NULL GROUP BY ALL
), attempts AS (
    SELECT batches.*, 'failure' AS outcome, nullif(error, '') AS error, occurred_at, fault_id
    FROM batches JOIN write_faults ON write_faults.writer = batches.writer AND occurred_at::DATE = day
    UNION ALL BY NAME
    SELECT *, 'success' AS outcome FROM batches
)
SELECT writer, first_seq,
       row_number() OVER (PARTITION BY writer, day ORDER BY outcome, occurred_at, fault_id)::INTEGER AS attempt,
       last_seq, size, outcome, error
FROM attempts
