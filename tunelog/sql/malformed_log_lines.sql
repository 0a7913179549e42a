WITH first AS (
    SELECT file_name, line_no, arg_min(line, received_at) AS line
    FROM scrobble_feed GROUP BY file_name, line_no
), parts AS (
    SELECT *, string_split(line, chr(9)) AS f FROM first WHERE line <> ''
)
SELECT file_name, line_no,
       CASE WHEN len(f) <> 6 THEN 'field_count' ELSE 'bad_time' END AS reason,
       CAST(len(f) AS INTEGER) AS fields
FROM parts
WHERE len(f) <> 6
   OR (f[2] <> '' AND (NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                       OR TRY_CAST(substr(f[2], 1, 19) AS TIMESTAMP) IS NULL))
