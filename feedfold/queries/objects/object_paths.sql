-- The paths and display names of the stored objects that have a feed.
SELECT bucket_name, object_key,
       's3://' || bucket_name || '/' || object_key AS upload_path,
       's3://' || bucket_name || '/' || master_key AS master_path,
       regexp_replace(object_key, '^user/', '') AS stg_file_name,
       regexp_replace(master_key, '^mstr/', '') AS mstr_file_name
FROM {{objects/routed_objects}}
WHERE master_key IS NOT NULL
