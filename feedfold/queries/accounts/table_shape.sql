-- Rows and columns of the upload, the old master and the new master.
WITH counts AS {{accounts/merge_stats}}
SELECT 'upload' AS table_role, stg_row_count AS row_count, stg_column_count AS column_count FROM counts
UNION ALL SELECT 'old master', mstr_prev_row_count, mstr_prev_column_count FROM counts
UNION ALL SELECT 'new master', mstr_new_row_count, mstr_new_column_count FROM counts
