-- The feed, paths and display names of every announced object.
SELECT seq, route, feed_name, primary_key, field_delimiter, text_qualifier,
       's3://' || bucket_name || '/' || object_key AS upload_path,
       's3://' || bucket_name || '/' || master_key AS master_path,
       if(route = 'none', NULL, regexp_replace(object_key, '^user/', '')) AS stg_file_name,
       regexp_replace(master_key, '^mstr/', '') AS mstr_file_name
FROM {{notifications/routed_notifications}}
WHERE verdict = 'valid'
