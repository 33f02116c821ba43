-- The work table after all notifications.
SELECT seq,
       CASE WHEN verdict <> 'valid' THEN 'rejected'
            WHEN object_key LIKE 'user/%' THEN 'queued' ELSE 'ignored' END AS outcome,
       bucket_name, object_key,
       if(outcome = 'queued', master_key, NULL) AS master_key,
       if(outcome = 'queued', primary_key, NULL) AS primary_key
FROM {{notifications/routed_notifications}}
