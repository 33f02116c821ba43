-- Uploads without a registered feed, by name pattern.
SELECT regexp_replace(object_key, '[0-9]+', '*', 'g') AS family, count(*) AS upload_count,
       count(DISTINCT bucket_name) AS bucket_count, sum(size_bytes)::BIGINT AS total_bytes,
       min(object_key) AS example_key
FROM {{objects/routed_objects}}
WHERE is_upload AND priority IS NULL
GROUP BY ALL
