WITH first AS (
    SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
    FROM scrobble_feed GROUP BY file_name, line_no
), parts AS (
    SELECT *, string_split(line, chr(9)) AS f FROM first WHERE line <> ''
)
SELECT file_name, line_no, received_at, f[1] AS user_key, f[2] AS played_text, f[3] AS artist_key,
       f[4] AS artist_name, f[5] AS track_key, f[6] AS track_name
FROM parts WHERE len(f) = 6
