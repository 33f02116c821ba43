-- Announced uploads per hour of event time and feed.
SELECT to_timestamp(floor(epoch(coalesce(event_time, received_at)) / 3600) * 3600) AS hour_start, priority,
       count(*) AS notification_count, coalesce(sum(object_size), 0)::BIGINT AS announced_bytes,
       count(*) FILTER (received_at > event_time + INTERVAL 15 MINUTE) AS late_count
FROM {{notifications/routed_notifications}}
WHERE object_key LIKE 'user/%' AND event_name LIKE 'ObjectCreated:%'
GROUP BY ALL
