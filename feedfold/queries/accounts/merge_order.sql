-- Each account's place in the merged master.
SELECT row_number() OVER (ORDER BY upload_id NULLS FIRST, line_no) AS row_no, account_id, origin, upload_id, line_no
FROM {{accounts/merged_accounts}}
