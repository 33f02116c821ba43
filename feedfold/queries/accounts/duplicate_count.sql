-- Rows, keys and the most repeated key of every upload.
WITH per_key AS (
    SELECT upload_id, account_id, count(DISTINCT line_no) AS copies FROM account_uploads GROUP BY ALL
)
SELECT upload_id,
       sum(copies)::BIGINT AS stg_row_count,
       count(*) AS stg_distinct_row_count,
       (sum(copies) - count(*))::BIGINT AS stg_duplicates,
       coalesce(sum(copies) FILTER (account_id IS NULL), 0)::BIGINT AS null_key_rows,
       first(account_id ORDER BY copies DESC, account_id) FILTER (account_id IS NOT NULL) AS top_account_id,
       coalesce(max(copies) FILTER (account_id IS NOT NULL), 0) AS top_key_rows
FROM per_key
GROUP BY upload_id
