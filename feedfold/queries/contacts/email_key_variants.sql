-- Addresses of one bucket that differ only in case, outer spaces or Unicode form.
SELECT bucket_name, lower(trim(nfc_normalize(email), ' ')) AS normal_email,
       count(*) AS variant_count, list(email ORDER BY email) AS variants
FROM (SELECT DISTINCT bucket_name, email FROM {{contacts/stacked_contacts}} WHERE email IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
