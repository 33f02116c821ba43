-- Merged contacts whose account is unknown.
SELECT bucket_name, email, account_id, upload_id
FROM {{contacts/merged_contacts}} ANTI JOIN {{accounts/union_by_name}} USING (account_id)
WHERE account_id IS NOT NULL
