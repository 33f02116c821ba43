-- Every notification with the feed of the key that it names.
SELECT n.*, f.priority,
       CASE WHEN f.priority IS NOT NULL THEN 'registered'
            WHEN object_key LIKE 'user/%' THEN 'default' ELSE 'none' END AS route,
       if(route = 'default', object_key[6:], f.feed_name) AS feed_name,
       if(route = 'default', 'mstr/' || object_key[6:], f.master_key) AS master_key,
       if(route = 'default', 'Id', f.primary_key) AS primary_key,
       if(route = 'default', ',', f.field_delimiter) AS field_delimiter,
       if(route = 'default', '"', f.text_qualifier) AS text_qualifier
FROM {{notifications/parsed_notifications}} n LEFT JOIN feeds f ON n.object_key GLOB f.key_pattern
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY f.priority) = 1
