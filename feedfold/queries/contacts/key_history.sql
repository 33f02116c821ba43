-- Every version of every contact.
WITH states AS (
    SELECT *, {'n': full_name, 'p': phone, 'a': account_id, 'o': opt_in, 'l': locale} AS state
    FROM {{contacts/stacked_contacts}}
    QUALIFY row_number() OVER (PARTITION BY bucket_name, email, upload_id ORDER BY line_no DESC) = 1
), openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY bucket_name, email ORDER BY upload_id NULLS FIRST)
)
SELECT bucket_name, row_number() OVER history AS version_no, email, full_name, phone, account_id, opt_in, locale,
       upload_id AS from_upload_id, lead(upload_id) OVER history AS to_upload_id
FROM openings
WINDOW history AS (PARTITION BY bucket_name, email ORDER BY upload_id NULLS FIRST)
