SELECT seq, played_text FROM scrobbles
WHERE track_key <> '' AND played_text <> ''
  AND (NOT regexp_full_match(played_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       OR TRY_CAST(substr(played_text, 1, 19) AS TIMESTAMP) IS NULL)
