-- Every notification with its verdict and the fields of its first record.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM notifications
), firsts AS (
    SELECT *, CASE WHEN json_type(document, '$.Records') = 'ARRAY'
               THEN json_extract(document, '$.Records[*]') END AS records,
           records[1] AS record
    FROM documents
)
SELECT seq, queue_name, received_at, records,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN coalesce(len(records), 0) = 0 THEN 'no_records'
            WHEN json_type(record, '$.s3.bucket.name') = 'VARCHAR'
             AND json_type(record, '$.s3.object.key') = 'VARCHAR' THEN 'valid'
            ELSE 'no_object' END AS verdict,
       if(verdict = 'valid', record ->> '$.s3.bucket.name', NULL) AS bucket_name,
       if(verdict = 'valid', record ->> '$.s3.object.key', NULL) AS object_key,
       if(json_type(record, '$.eventName') = 'VARCHAR', record ->> '$.eventName', NULL) AS event_name,
       if(regexp_full_match(record ->> '$.eventTime', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z'),
          try_cast(record ->> '$.eventTime' AS TIMESTAMPTZ), NULL) AS event_time,
       if(json_type(record, '$.s3.object.size') IN ('BIGINT', 'UBIGINT'),
          try_cast(record ->> '$.s3.object.size' AS BIGINT), NULL) AS object_size,
       if(json_type(record, '$.s3.object.sequencer') = 'VARCHAR', record ->> '$.s3.object.sequencer', NULL) AS sequencer
FROM firsts
