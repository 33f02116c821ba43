-- The CSV records of every bucket's contact master.
SELECT DISTINCT bucket_name, 0::BIGINT AS row_no, 'email,full_name,phone,account_id,opt_in' AS record_text
FROM contact_master
UNION ALL
SELECT bucket_name,
       row_number() OVER (PARTITION BY bucket_name ORDER BY line_no),
       array_to_string([
           if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
           FOR cell IN [email, full_name, phone, account_id::VARCHAR,
               CASE WHEN opt_in THEN 'True' WHEN NOT opt_in THEN 'False' END]
       ], ',')
FROM contact_master
