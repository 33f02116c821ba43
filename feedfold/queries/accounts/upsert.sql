-- The account master after all uploads.
SELECT * EXCLUDE (origin, upload_id, line_no) FROM {{accounts/merged_accounts}}
