WITH first AS (
    SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
    FROM scrobble_feed GROUP BY file_name, line_no
), parts AS (
    SELECT file_name, line_no, received_at, string_split(line, chr(9)) AS f FROM first WHERE line <> ''
), feed_kept AS (
    SELECT file_name, line_no, received_at, f[1] AS user_key, f[2] AS played_text,
           NULLIF(f[3], '') AS artist_key, NULLIF(f[4], '') AS artist_name, f[5] AS track_key, NULLIF(f[6], '') AS track_name
    FROM parts
    WHERE len(f) = 6 AND f[5] <> ''
      AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                         AND TRY_CAST(substr(f[2], 1, 19) AS TIMESTAMP) IS NOT NULL))
), all_kept AS (
    SELECT 0 AS src, seq, NULL::TIMESTAMP AS received_at, NULL AS file_name, NULL::BIGINT AS line_no, user_key, played_text,
           NULLIF(artist_key, '') AS artist_key, NULLIF(artist_name, '') AS artist_name, track_key, NULLIF(track_name, '') AS track_name
    FROM scrobbles WHERE track_key IS NOT NULL AND track_key <> ''
    UNION ALL
    SELECT 1, NULL, received_at, file_name, line_no, user_key, played_text, artist_key, artist_name, track_key, track_name
    FROM feed_kept
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY src, seq, received_at, file_name, line_no) AS ord FROM all_kept
), artists AS (
    SELECT artist_key, row_number() OVER (ORDER BY min(ord)) AS artist_id FROM ordered GROUP BY artist_key
), tracks AS (
    SELECT track_key, row_number() OVER (ORDER BY min(ord)) AS track_id FROM ordered GROUP BY track_key
)
SELECT CAST(o.ord AS BIGINT) AS play_id,
       CASE WHEN regexp_full_match(right(NULLIF(o.user_key, ''), 6), '[0-9]+') THEN CAST(right(o.user_key, 6) AS BIGINT) END AS user_id,
       CAST(t.track_id AS BIGINT) AS track_id,
       CASE WHEN regexp_full_match(o.played_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN TRY_CAST(substr(o.played_text, 1, 19) AS TIMESTAMP) END AS played_at,
       o.file_name, o.line_no
FROM ordered o JOIN tracks t ON t.track_key = o.track_key
WHERE o.src = 1
