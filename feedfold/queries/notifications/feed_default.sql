-- The feeds derived for announced uploads that no pattern claims.
SELECT object_key, feed_name, master_key, primary_key, field_delimiter, text_qualifier, count(*) AS notification_count
FROM {{notifications/routed_notifications}}
WHERE route = 'default'
GROUP BY ALL
