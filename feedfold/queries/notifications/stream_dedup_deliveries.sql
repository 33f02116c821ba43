-- The first delivery of every message.
SELECT queue_name, message_id, seq, received_at, body
FROM notifications
QUALIFY seq = min(seq) OVER (PARTITION BY queue_name, message_id)
