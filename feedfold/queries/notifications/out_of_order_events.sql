-- Events delivered after a newer event on the same object.
WITH ranked AS (
    SELECT seq, bucket_name, object_key, ltrim(upper(sequencer), '0') AS digits
    FROM {{notifications/event_extract}}
    WHERE regexp_full_match(sequencer, '[0-9A-Fa-f]+')
)
SELECT late.seq, bucket_name, object_key,
       first(newer.seq ORDER BY length(newer.digits) DESC, newer.digits DESC, newer.seq) AS newer_seq
FROM ranked late JOIN ranked newer USING (bucket_name, object_key)
WHERE newer.seq < late.seq AND (length(newer.digits), newer.digits) > (length(late.digits), late.digits)
GROUP BY ALL
