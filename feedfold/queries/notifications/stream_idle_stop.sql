-- The stop event of every session.
SELECT queue_name, last_message_at + INTERVAL 15 MINUTE AS stop_at, message_count, 'stop' AS action
FROM {{notifications/idle_sessions}}
