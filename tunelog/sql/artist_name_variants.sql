SELECT NULLIF(artist_key, '') AS artist_key, count(DISTINCT coalesce(artist_name, '')) AS names,
       NULLIF(arg_min(artist_name, seq), '') AS first_name
FROM scrobbles WHERE track_key <> ''
GROUP BY NULLIF(artist_key, '') HAVING count(DISTINCT coalesce(artist_name, '')) >= 2
