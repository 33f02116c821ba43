-- The rows to delete or restore in order to undo each bucket's latest upload.
WITH marked AS (
    SELECT *, coalesce(upload_id = max(upload_id) OVER (PARTITION BY bucket_name), false) AS is_undone
    FROM {{contacts/stacked_contacts}}
), earlier AS (
    SELECT * FROM marked
    WHERE NOT is_undone
    QUALIFY row_number() OVER (PARTITION BY bucket_name, email ORDER BY upload_id DESC NULLS LAST, line_no DESC) = 1
)
SELECT u.bucket_name, u.upload_id AS undone_upload_id, if(e.line_no IS NULL, 'delete', 'restore') AS action,
       u.email, e.full_name, e.phone, e.account_id, e.opt_in, e.locale
FROM (SELECT DISTINCT bucket_name, upload_id, email FROM marked WHERE is_undone) u
LEFT JOIN earlier e ON u.bucket_name = e.bucket_name AND u.email IS NOT DISTINCT FROM e.email
