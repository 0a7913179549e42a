SELECT track_key, count(DISTINCT coalesce(NULLIF(artist_key, ''), chr(0))) AS artist_keys,
       NULLIF(arg_min(artist_key, seq), '') AS first_artist_key
FROM scrobbles WHERE track_key <> ''
GROUP BY track_key HAVING count(DISTINCT coalesce(NULLIF(artist_key, ''), chr(0))) >= 2
