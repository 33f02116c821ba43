-- The bytes of every master and of its uploads.
WITH masters AS (
    SELECT bucket_name, object_key AS master_key, strlen(file_text) AS master_size
    FROM stored_objects WHERE object_key LIKE 'mstr/%'
)
SELECT bucket_name, master_key, coalesce(master_size, 0) AS master_bytes, count(object_key) AS upload_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS upload_bytes, coalesce(max(size_bytes), 0) AS largest_upload_bytes
FROM masters FULL JOIN (SELECT * FROM {{objects/routed_objects}} WHERE is_upload) USING (bucket_name, master_key)
GROUP BY ALL
