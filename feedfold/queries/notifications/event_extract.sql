-- The first record of every valid notification.
SELECT seq, bucket_name, object_key, 's3://' || bucket_name || '/' || object_key AS object_path,
       event_name, event_time, object_size, sequencer, len(records)::INTEGER AS record_count
FROM {{notifications/parsed_notifications}}
WHERE verdict = 'valid'
