-- The account master on 15 March 2026.
SELECT * EXCLUDE (origin, upload_id, line_no), upload_id
FROM {{accounts/union_by_name}}
WHERE origin = 'master'
   OR upload_id IN (SELECT upload_id FROM upload_files WHERE received_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY upload_id DESC NULLS LAST, line_no DESC) = 1
