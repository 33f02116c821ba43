-- The merged contact masters, in row order.
SELECT bucket_name,
       row_number() OVER (PARTITION BY bucket_name ORDER BY upload_id NULLS FIRST, line_no) AS row_no,
       if(upload_id IS NULL, 'master', 'upload') AS origin,
       email, full_name, phone, account_id, opt_in, locale
FROM {{contacts/merged_contacts}}
