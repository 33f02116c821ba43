-- Uploads whose first line holds another delimiter more often than their feed's.
WITH candidates AS (
    SELECT *, regexp_extract(regexp_replace(file_text, '^\x{feff}', ''), '[^\r\n]+') AS line,
           unnest([',', ';', chr(9), '|']) AS candidate, unnest([1, 2, 3, 4]) AS place
    FROM {{objects/routed_objects}}
    WHERE is_upload
)
SELECT bucket_name, object_key, field_delimiter AS expected_delimiter,
       first(candidate ORDER BY len(string_split(line, candidate)) DESC, place) AS likely_delimiter
FROM candidates
WHERE len(string_split(line, candidate)) > len(string_split(line, field_delimiter))
GROUP BY ALL
