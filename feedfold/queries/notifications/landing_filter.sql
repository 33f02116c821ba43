-- Deliveries and objects per bucket and top folder.
SELECT bucket_name, regexp_extract(object_key, '^[^/]*/') AS top_folder, top_folder = 'user/' AS is_admitted,
       count(*) AS notification_count, count(DISTINCT object_key) AS object_count
FROM {{notifications/event_extract}}
GROUP BY ALL
