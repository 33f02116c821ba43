-- Worker starts and running time under four idle limits.
WITH waits AS (
    SELECT queue_name,
           lead(epoch_us(received_at))
               OVER (PARTITION BY queue_name ORDER BY received_at) - epoch_us(received_at) AS wait
    FROM notifications
), limited AS (
    SELECT *, limit_minutes * 60000000::BIGINT AS patience
    FROM (SELECT *, unnest([5, 15, 30, 60]) AS limit_minutes FROM waits)
)
SELECT queue_name, limit_minutes, count(*) FILTER (wait IS NULL OR wait >= patience) AS start_count,
       sum(if(wait < patience, wait, patience))::DOUBLE / 1e6 AS running_seconds
FROM limited
GROUP BY ALL
