-- What each upload does when they are merged one after the other.
WITH held AS (
    SELECT account_id, count(*) AS copies FROM account_master GROUP BY ALL
), sent AS (
    SELECT upload_id, account_id, count(DISTINCT line_no) AS lines,
           upload_id = min(upload_id) OVER () AS is_first_upload,
           upload_id = min(upload_id) OVER (PARTITION BY account_id) AS is_first_of_key
    FROM account_uploads
    GROUP BY upload_id, account_id
), counts AS (
    SELECT upload_id,
           sum(lines)::BIGINT AS stg_row_count,
           sum(CASE WHEN is_first_of_key AND copies IS NULL THEN 0 WHEN is_first_upload THEN copies ELSE 1 END)::BIGINT
               AS update_count,
           count(*) FILTER (is_first_of_key AND copies IS NULL) AS new_record_count
    FROM sent LEFT JOIN held ON sent.account_id IS NOT DISTINCT FROM held.account_id
    GROUP BY upload_id
)
SELECT *, ((SELECT count(*) FROM held) + sum(new_record_count) OVER (ORDER BY upload_id))::BIGINT AS mstr_new_row_count
FROM counts
