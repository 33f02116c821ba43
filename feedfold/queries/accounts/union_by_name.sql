-- All master and upload rows under the evolved schema.
SELECT 'master' AS origin, NULL::BIGINT AS upload_id, line_no, account_id, holder_name, city, balance, is_active,
       credit_limit::DOUBLE AS credit_limit, postal_code::VARCHAR AS postal_code, note, NULL::VARCHAR AS tier
FROM account_master
UNION ALL
SELECT 'upload', upload_id, line_no, account_id, holder_name, NULL, balance, is_active,
       credit_limit, postal_code, note, tier
FROM account_uploads
