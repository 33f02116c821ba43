-- Every stored object with its size and its feed's priority, master and delimiter.
SELECT o.*, strlen(file_text) AS size_bytes, object_key LIKE 'user/%' AS is_upload, f.priority,
       coalesce(f.master_key, if(is_upload, 'mstr/' || object_key[6:], NULL)) AS master_key,
       coalesce(f.field_delimiter, ',') AS field_delimiter
FROM stored_objects o LEFT JOIN feeds f ON o.object_key GLOB f.key_pattern
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY f.priority) = 1
