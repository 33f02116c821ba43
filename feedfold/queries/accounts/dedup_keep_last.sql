-- The last row of every key in every upload.
SELECT *
FROM account_uploads
QUALIFY row_number() OVER (PARTITION BY upload_id, account_id ORDER BY line_no DESC) = 1
