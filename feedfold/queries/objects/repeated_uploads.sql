-- Uploads whose text had been sent to the same master before.
SELECT bucket_name, object_key, master_key,
       first(object_key)
           OVER (PARTITION BY bucket_name, master_key, file_text ORDER BY modified_at, object_key) AS original_key,
       size_bytes
FROM {{objects/routed_objects}}
WHERE is_upload AND size_bytes > 0
QUALIFY object_key <> original_key
