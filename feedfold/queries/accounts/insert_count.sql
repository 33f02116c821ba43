-- The uploaded keys that the master lacks.
SELECT count(*) AS new_record_count
FROM (SELECT account_id FROM account_uploads EXCEPT SELECT account_id FROM account_master)
