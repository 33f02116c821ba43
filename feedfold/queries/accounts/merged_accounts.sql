-- Each account's last row, with where it came from.
SELECT *
FROM {{accounts/union_by_name}}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY upload_id DESC NULLS LAST, line_no DESC) = 1
