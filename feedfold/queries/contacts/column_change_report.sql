-- Values erased, filled, changed and left per bucket and column.
WITH old AS (
    SELECT * FROM contact_master QUALIFY row_number() OVER (PARTITION BY bucket_name, email ORDER BY line_no DESC) = 1
), cells AS (
    SELECT n.bucket_name,
           unnest(['full_name', 'phone', 'account_id', 'opt_in', 'locale']) AS column_name,
           unnest([o.full_name, o.phone, o.account_id::VARCHAR, o.opt_in::VARCHAR, NULL]) AS was,
           unnest([n.full_name, n.phone, n.account_id::VARCHAR, n.opt_in::VARCHAR, n.locale]) AS becomes
    FROM {{contacts/merged_contacts}} n JOIN old o
        ON n.bucket_name = o.bucket_name AND n.email IS NOT DISTINCT FROM o.email
    WHERE n.upload_id IS NOT NULL
)
SELECT bucket_name, column_name,
       count(*) FILTER (was IS NOT NULL AND becomes IS NULL) AS erased_count,
       count(*) FILTER (was IS NULL AND becomes IS NOT NULL) AS filled_count,
       count(*) FILTER (was <> becomes) AS changed_count,
       count(*) FILTER (was IS NOT DISTINCT FROM becomes) AS same_count
FROM cells
GROUP BY ALL
