-- The contact masters that the uploads alone make.
WITH kept AS (
    SELECT * FROM contact_uploads
    QUALIFY row_number() OVER (PARTITION BY bucket_name, email ORDER BY upload_id DESC, line_no DESC) = 1
)
SELECT bucket_name, row_number() OVER (PARTITION BY bucket_name ORDER BY upload_id, line_no) AS row_no,
       email, full_name, phone, account_id, opt_in, locale
FROM kept
