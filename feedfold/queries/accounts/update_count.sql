-- The master rows whose key is uploaded.
SELECT count(*) AS update_count
FROM account_master m SEMI JOIN account_uploads u ON m.account_id IS NOT DISTINCT FROM u.account_id
