-- Merged uploads under a tenth of, or over ten times, their master's median rows.
SELECT run_id, entry_no, bucket_name, mstr_file_name, stg_row_count, median(stg_row_count) OVER master AS median_rows,
       CASE WHEN stg_row_count::DOUBLE * 10 < median_rows THEN 'small'
            WHEN stg_row_count > median_rows * 10 THEN 'large' END AS direction
FROM {{logs/log_merge_history}}
WHERE status = 'Success' AND mstr_file_name IS NOT NULL AND stg_row_count IS NOT NULL
WINDOW master AS (PARTITION BY bucket_name, mstr_file_name)
QUALIFY count(*) OVER master >= 5 AND direction IS NOT NULL
