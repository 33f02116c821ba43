-- The counts of merging all uploads at once.
SELECT (SELECT count(DISTINCT (upload_id, line_no)) FROM account_uploads) AS stg_row_count,
       8::BIGINT AS stg_column_count,
       (SELECT count(DISTINCT (upload_id, line_no)) - count(DISTINCT [account_id]) FROM account_uploads)
           AS stg_duplicates,
       (SELECT count(DISTINCT [account_id]) FROM account_uploads) AS stg_distinct_row_count,
       (SELECT count(*) FROM account_master) AS mstr_prev_row_count,
       8::BIGINT AS mstr_prev_column_count,
       (SELECT count(*) FROM {{accounts/merged_accounts}}) AS mstr_new_row_count,
       9::BIGINT AS mstr_new_column_count,
       {{accounts/update_count}} AS update_count,
       {{accounts/insert_count}} AS new_record_count
