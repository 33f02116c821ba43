-- The sessions of every queue's worker under an idle limit of 15 minutes.
WITH gaps AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at))
               OVER (PARTITION BY queue_name ORDER BY received_at, seq) AS gap
    FROM notifications
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap >= 900000000)
               OVER (PARTITION BY queue_name ORDER BY received_at, seq) AS session_no
    FROM gaps
)
SELECT queue_name, session_no, min(received_at) AS started_at, max(received_at) AS last_message_at,
       count(*) AS message_count, max(gap - 900000000) FILTER (gap >= 900000000) AS off_micros
FROM numbered
GROUP BY ALL
