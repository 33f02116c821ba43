-- Announced objects against the store.
SELECT seq, file_text IS NOT NULL AS is_stored, coalesce(strlen(file_text), 0) AS stored_bytes,
       object_size <> strlen(file_text) AS size_differs
FROM {{notifications/event_extract}} LEFT JOIN stored_objects USING (bucket_name, object_key)
