-- Merges that met another number of rows than the merge before had left.
SELECT run_id, entry_no, bucket_name, mstr_file_name,
       lag(mstr_new_row_count)
           OVER (PARTITION BY bucket_name, mstr_file_name ORDER BY started_at, run_id, entry_no) AS expected_rows,
       mstr_prev_row_count AS found_rows,
       CASE WHEN found_rows = 0 THEN 'reset' WHEN found_rows < expected_rows THEN 'shrunk' ELSE 'grown' END AS finding
FROM {{logs/log_merge_history}}
WHERE mstr_file_name IS NOT NULL AND mstr_prev_row_count IS NOT NULL AND mstr_new_row_count IS NOT NULL
QUALIFY found_rows <> expected_rows
