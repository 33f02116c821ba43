-- Each contact's last row, with where it came from.
SELECT *
FROM {{contacts/stacked_contacts}}
QUALIFY row_number() OVER (PARTITION BY bucket_name, email ORDER BY upload_id DESC NULLS LAST, line_no DESC) = 1
