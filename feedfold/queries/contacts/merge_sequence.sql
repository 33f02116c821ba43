-- What each upload does when a bucket's uploads are merged one after the other.
WITH held AS (
    SELECT bucket_name, email, count(*) AS copies FROM contact_master GROUP BY ALL
), opening AS (
    SELECT bucket_name, sum(copies) AS master_rows, count(*) AS master_keys FROM held GROUP BY ALL
), sent AS (
    SELECT bucket_name, upload_id, email, count(DISTINCT line_no) AS lines,
           upload_id = min(upload_id) OVER (PARTITION BY bucket_name) AS is_first_upload,
           upload_id = min(upload_id) OVER (PARTITION BY bucket_name, email) AS is_first_of_key
    FROM contact_uploads
    GROUP BY bucket_name, upload_id, email
), counts AS (
    SELECT s.bucket_name, upload_id, is_first_upload, sum(lines)::BIGINT AS lines, count(*) AS keys,
           sum(CASE WHEN is_first_of_key AND copies IS NULL THEN 0 WHEN is_first_upload THEN copies ELSE 1 END)
               AS updated,
           count(*) FILTER (is_first_of_key AND copies IS NULL) AS added
    FROM sent s LEFT JOIN held h ON s.bucket_name = h.bucket_name AND s.email IS NOT DISTINCT FROM h.email
    GROUP BY ALL
), sized AS (
    SELECT *, (coalesce(master_keys, 0) + sum(added) OVER (PARTITION BY bucket_name ORDER BY upload_id))::BIGINT AS size
    FROM counts LEFT JOIN opening USING (bucket_name)
)
SELECT bucket_name, upload_id, lines AS stg_row_count, lines - keys AS stg_duplicates, keys AS stg_distinct_row_count,
       if(is_first_upload, coalesce(master_rows, 0), size - added)::BIGINT AS mstr_prev_row_count,
       updated::BIGINT AS update_count, added AS new_record_count, size AS mstr_new_row_count
FROM sized
