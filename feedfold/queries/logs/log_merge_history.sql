-- One row per attempt, with its result and statistics.
WITH entries AS (
    SELECT *, max(entry_no) FILTER (regexp_matches(entry_text, '^Processing the file: s3://[^/]*/'))
                  OVER (PARTITION BY run_id ORDER BY entry_no) AS attempt
    FROM (SELECT DISTINCT * FROM worker_logs)
), attempts AS (
    SELECT run_id, attempt,
           first(entry_text[27:] ORDER BY entry_no) AS path,
           first(logged_at ORDER BY entry_no) AS started_at,
           first(logged_at ORDER BY entry_no) FILTER (starts_with(entry_text, 'Merge Result: ')) AS finished_at,
           first(entry_text[15:] ORDER BY entry_no) FILTER (starts_with(entry_text, 'Merge Result: ')) AS status,
           first(entry_text ORDER BY entry_no) FILTER (starts_with(entry_text, 'stg_file_name: ')) AS statistics
    FROM entries
    WHERE attempt IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT *, [line FOR line IN string_split(statistics, chr(10)) IF contains(line, ': ')] AS lines,
           [split_part(line, ': ', 1) FOR line IN lines] AS names,
           [rtrim(line[strpos(line, ': ') + 2:], ' ') FOR line IN lines] AS texts,
           [if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) FOR text IN texts] AS numbers
    FROM attempts
)
SELECT run_id, attempt AS entry_no, split_part(path, '/', 1) AS bucket_name, path[strpos(path, '/') + 1:] AS object_key,
       started_at, finished_at, status,
       texts[list_position(names, 'stg_file_name')] AS stg_file_name,
       texts[list_position(names, 'mstr_file_name')] AS mstr_file_name,
       numbers[list_position(names, 'stg_row_count')] AS stg_row_count,
       numbers[list_position(names, 'stg_column_count')] AS stg_column_count,
       numbers[list_position(names, 'stg_file_size')] AS stg_file_size,
       numbers[list_position(names, 'stg_duplicates')] AS stg_duplicates,
       numbers[list_position(names, 'stg_distinct_row_count')] AS stg_distinct_row_count,
       numbers[list_position(names, 'mstr_prev_row_count')] AS mstr_prev_row_count,
       numbers[list_position(names, 'mstr_prev_column_count')] AS mstr_prev_column_count,
       numbers[list_position(names, 'mstr_prev_file_size')] AS mstr_prev_file_size,
       numbers[list_position(names, 'mstr_new_row_count')] AS mstr_new_row_count,
       numbers[list_position(names, 'mstr_new_column_count')] AS mstr_new_column_count,
       numbers[list_position(names, 'mstr_new_file_size')] AS mstr_new_file_size,
       numbers[list_position(names, 'update_count')] AS update_count,
       numbers[list_position(names, 'new_record_count')] AS new_record_count
FROM listed
