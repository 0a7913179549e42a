, feed_first AS (
    SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
    FROM scrobble_feed GROUP BY file_name, line_no
), feed_parts AS (
    SELECT file_name, line_no, received_at, string_split(line, chr(9)) AS f FROM feed_first WHERE line <> ''
), feed_kept AS (
    SELECT file_name, line_no, received_at, f[1] AS user_key, f[2] AS played_text,
           NULLIF(f[3], '') AS artist_key, NULLIF(f[4], '') AS artist_name, f[5] AS track_key, NULLIF(f[6], '') AS track_name
    FROM feed_parts
    WHERE len(f) = 6 AND f[5] <> ''
      AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                         AND TRY_CAST(substr(f[2], 1, 19) AS TIMESTAMP) IS NOT NULL))
), all_kept AS (
    SELECT 0 AS src, seq, NULL::TIMESTAMP AS received_at, NULL AS file_name, NULL::BIGINT AS line_no, user_key, played_text,
           artist_key, artist_name, track_key, track_name
    FROM kept
    UNION ALL
    SELECT 1, NULL, received_at, file_name, line_no, user_key, played_text, artist_key, artist_name, track_key, track_name
    FROM feed_kept
), all_ordered AS (
    SELECT *, row_number() OVER (ORDER BY src, seq, received_at, file_name, line_no) AS ord FROM all_kept
), all_tracks AS (
    SELECT track_key, arg_min(track_name, ord) AS track_name FROM all_ordered GROUP BY track_key
), feed_plays AS (
    SELECT CASE WHEN regexp_full_match(right(NULLIF(o.user_key, ''), 6), '[0-9]+') THEN CAST(right(o.user_key, 6) AS BIGINT) END AS user_id,
           t.track_name,
           CASE WHEN regexp_full_match(o.played_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN TRY_CAST(substr(o.played_text, 1, 19) AS TIMESTAMP) END AS played_at
    FROM all_ordered o JOIN all_tracks t ON t.track_key = o.track_key
    WHERE o.src = 1
)
