-- All master and upload rows, with a null upload_id for those of the masters.
SELECT bucket_name, NULL::BIGINT AS upload_id, line_no, email, full_name, phone, account_id, opt_in,
       NULL::VARCHAR AS locale
FROM contact_master
UNION ALL BY NAME
SELECT DISTINCT * FROM contact_uploads
