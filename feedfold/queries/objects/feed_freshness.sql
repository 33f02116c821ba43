-- When the uploads of every registered feed last came to each bucket.
WITH sightings AS (
    SELECT bucket_name, priority, modified_at,
           epoch_us(modified_at) - lag(epoch_us(modified_at))
               OVER (PARTITION BY bucket_name, priority ORDER BY modified_at) AS gap
    FROM {{objects/routed_objects}}
    WHERE is_upload AND priority IS NOT NULL
    UNION ALL
    SELECT bucket_name, priority, NULL, NULL FROM stored_objects JOIN feeds ON object_key = master_key
)
SELECT bucket_name, priority, count(modified_at) AS upload_count, max(modified_at) AS last_upload_at,
       max(gap) / 1e6 AS longest_gap_seconds,
       coalesce(last_upload_at + INTERVAL 168 HOUR < (SELECT max(modified_at) FROM stored_objects), true) AS is_stale
FROM sightings
GROUP BY bucket_name, priority
