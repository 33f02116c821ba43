-- The account master after all uploads, with the upload that each row came from.
SELECT * EXCLUDE (origin, upload_id, line_no), upload_id FROM {{accounts/merged_accounts}}
