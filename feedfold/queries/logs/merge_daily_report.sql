-- Attempts, rows and bytes per day and bucket.
SELECT make_timestamp(epoch_us(started_at))::DATE AS merge_day, bucket_name, count(*) AS attempt_count,
       count(*) FILTER (status = 'Success') AS success_count,
       count(*) FILTER (status NOT IN ('Success', '')) AS failure_count,
       coalesce(sum(update_count) FILTER (status = 'Success'), 0)::BIGINT AS rows_updated,
       coalesce(sum(new_record_count) FILTER (status = 'Success'), 0)::BIGINT AS rows_added,
       coalesce(sum(stg_file_size) FILTER (status = 'Success'), 0)::BIGINT AS bytes_uploaded,
       coalesce(sum(mstr_new_file_size) FILTER (status = 'Success'), 0)::BIGINT AS bytes_written,
       bytes_written / nullif(bytes_uploaded, 0) AS write_amplification
FROM {{logs/log_merge_history}}
GROUP BY merge_day, bucket_name
