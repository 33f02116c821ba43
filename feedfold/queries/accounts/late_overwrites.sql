-- Accounts whose winning upload was sent before another upload that holds them.
WITH held AS (
    SELECT DISTINCT account_id, upload_id, sent_at FROM account_uploads LEFT JOIN upload_files USING (upload_id)
), winning AS (
    SELECT * FROM held QUALIFY upload_id = max(upload_id) OVER (PARTITION BY account_id)
)
SELECT w.account_id, w.upload_id AS winning_upload_id, w.sent_at AS winning_sent_at,
       h.upload_id AS newest_upload_id, h.sent_at AS newest_sent_at
FROM winning w JOIN held h ON w.account_id IS NOT DISTINCT FROM h.account_id AND h.sent_at > w.sent_at
QUALIFY row_number() OVER (PARTITION BY w.account_id ORDER BY h.sent_at DESC, h.upload_id DESC) = 1
