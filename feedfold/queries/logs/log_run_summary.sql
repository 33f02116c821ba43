-- The life and the attempts of every run.
WITH runs AS (
    SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
           bool_or(entry_text = 'Completed') AS is_completed
    FROM worker_logs
    GROUP BY ALL
)
SELECT run_id, r.started_at, ended_at, count(entry_no) AS attempt_count,
       count(entry_no) - count(status) AS unfinished_count,
       coalesce(sum(epoch_us(finished_at) - epoch_us(a.started_at)), 0)::DOUBLE / 1e6 AS busy_seconds, is_completed
FROM runs r LEFT JOIN {{logs/log_merge_history}} a USING (run_id)
GROUP BY ALL
