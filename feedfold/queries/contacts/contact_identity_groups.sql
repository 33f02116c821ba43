-- The addresses that can be reached from each address over shared phones.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT bucket_name, email, phone FROM {{contacts/stacked_contacts}} WHERE email IS NOT NULL
), reached(bucket_name, email, other) AS (
    SELECT bucket_name, email, email FROM pairs
    UNION
    SELECT r.bucket_name, r.email, b.email
    FROM reached r
    JOIN pairs a ON a.bucket_name = r.bucket_name AND a.email = r.other AND a.phone <> ''
    JOIN pairs b ON b.bucket_name = a.bucket_name AND b.phone = a.phone
)
SELECT bucket_name, email, min(other) AS group_email, count(*) AS group_size FROM reached GROUP BY ALL
