-- Stored uploads that no first record names verbatim.
WITH records AS (
    SELECT unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM {{notifications/parsed_notifications}}
    WHERE verdict = 'valid'
), named AS (
    SELECT place, record ->> '$.s3.bucket.name' AS bucket_name, record ->> '$.s3.object.key' AS key,
           CASE WHEN regexp_full_match(key, '([^%]|%[0-9A-Fa-f]{2})*')
               THEN try(url_decode(replace(key, '+', ' '))) END AS decoded
    FROM records
    WHERE json_type(record, '$.s3.bucket.name') = 'VARCHAR' AND json_type(record, '$.s3.object.key') = 'VARCHAR'
)
SELECT o.bucket_name, object_key,
       CASE WHEN bool_or(place = 1) THEN 'encoded_key'
            WHEN count(place) > 0 THEN 'later_record' ELSE 'unannounced' END AS reason
FROM stored_objects o LEFT JOIN named n ON o.bucket_name = n.bucket_name AND object_key IN (key, decoded)
WHERE object_key LIKE 'user/%'
GROUP BY ALL
HAVING count(*) FILTER (place = 1 AND key = object_key) = 0
