-- The rows of every listed file, and those of them that still stand in a master.
WITH judged AS (
    SELECT upload_id, row_number() OVER (PARTITION BY account_id ORDER BY upload_id DESC, line_no DESC) = 1 AS survives
    FROM (SELECT DISTINCT upload_id, line_no, account_id FROM account_uploads)
    UNION ALL
    SELECT upload_id, row_number() OVER (PARTITION BY bucket_name, email ORDER BY upload_id DESC, line_no DESC) = 1
    FROM (SELECT DISTINCT upload_id, line_no, bucket_name, email FROM contact_uploads)
)
SELECT upload_id, count(survives) AS row_count, count(*) FILTER (survives) AS surviving_count,
       row_count > 0 AND surviving_count = 0 AS is_superseded
FROM upload_files LEFT JOIN judged USING (upload_id)
GROUP BY upload_id
