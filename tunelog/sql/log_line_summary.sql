SELECT count(*) AS lines,
       count(*) FILTER (WHERE track_key <> '') AS kept_lines,
       count(*) FILTER (WHERE track_key IS NULL OR track_key = '') AS dropped_lines,
       count(*) FILTER (WHERE track_key <> '' AND (played_text IS NULL OR played_text = '')) AS missing_time,
       count(*) FILTER (WHERE track_key <> '' AND (user_key IS NULL OR user_key = '')) AS missing_user,
       count(*) FILTER (WHERE track_key <> '' AND (artist_key IS NULL OR artist_key = '')) AS missing_artist_key
FROM scrobbles
