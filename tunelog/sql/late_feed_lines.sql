WITH first AS (
    SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
    FROM scrobble_feed GROUP BY file_name, line_no
), parts AS (
    SELECT *, string_split(line, chr(9)) AS f FROM first WHERE line <> ''
), timed AS (
    SELECT file_name, line_no, received_at,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN TRY_CAST(substr(f[2], 1, 19) AS TIMESTAMP) END AS played_at
    FROM parts WHERE len(f) = 6
)
SELECT file_name, line_no, played_at, received_at,
       (epoch_us(received_at) - epoch_us(played_at)) / 3600000000.0 AS delay_hours
FROM timed
WHERE played_at IS NOT NULL AND epoch_us(received_at) - epoch_us(played_at) > 24 * 3600000000
