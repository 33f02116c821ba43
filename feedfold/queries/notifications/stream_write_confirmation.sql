-- The first write of its master within ten minutes after each announced upload.
WITH created AS (
    SELECT * FROM {{notifications/routed_notifications}} WHERE verdict = 'valid' AND event_name LIKE 'ObjectCreated:%'
)
SELECT u.seq, u.bucket_name, u.master_key, w.seq AS write_seq,
       (epoch_us(w.received_at) - epoch_us(u.received_at)) / 1e6 AS wait_seconds
FROM created u
LEFT JOIN created w ON w.bucket_name = u.bucket_name AND w.object_key = u.master_key
                   AND w.received_at > u.received_at AND w.received_at <= u.received_at + INTERVAL 10 MINUTE
WHERE u.object_key LIKE 'user/%'
QUALIFY row_number() OVER (PARTITION BY u.seq ORDER BY w.received_at, w.seq) = 1
