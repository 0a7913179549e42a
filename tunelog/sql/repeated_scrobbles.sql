SELECT seq, previous_seq FROM (
    SELECT seq,
           lag(seq) OVER w AS previous_seq,
           lag(user_key) OVER w AS pu, lag(played_text) OVER w AS pp, lag(artist_key) OVER w AS pak,
           lag(artist_name) OVER w AS pan, lag(track_key) OVER w AS ptk, lag(track_name) OVER w AS ptn,
           user_key, played_text, artist_key, artist_name, track_key, track_name
    FROM scrobbles WINDOW w AS (ORDER BY seq)
) AS l
WHERE previous_seq IS NOT NULL
  AND user_key IS NOT DISTINCT FROM pu AND played_text IS NOT DISTINCT FROM pp
  AND artist_key IS NOT DISTINCT FROM pak AND artist_name IS NOT DISTINCT FROM pan
  AND track_key IS NOT DISTINCT FROM ptk AND track_name IS NOT DISTINCT FROM ptn
