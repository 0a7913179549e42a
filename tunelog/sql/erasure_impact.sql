-- reads clean tables
SELECT e.request_id, e.target_kind, e.target_key,
       CASE e.target_kind
           WHEN 'user' THEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = CASE WHEN regexp_full_match(substr(e.target_key, 6), '[0-9]+') THEN CAST(substr(e.target_key, 6) AS BIGINT) END)
           WHEN 'artist' THEN EXISTS (SELECT 1 FROM artists a WHERE a.artist_key = e.target_key)
           WHEN 'track' THEN EXISTS (SELECT 1 FROM tracks t WHERE t.track_key = e.target_key)
           ELSE false END AS matched,
       CASE e.target_kind
           WHEN 'user' THEN (SELECT count(*) FROM plays p WHERE p.user_id = CASE WHEN regexp_full_match(substr(e.target_key, 6), '[0-9]+') THEN CAST(substr(e.target_key, 6) AS BIGINT) END)
           WHEN 'artist' THEN (SELECT count(*) FROM plays p JOIN tracks t ON t.track_id = p.track_id JOIN artists a ON a.artist_id = t.artist_id WHERE a.artist_key = e.target_key)
           WHEN 'track' THEN (SELECT count(*) FROM plays p JOIN tracks t ON t.track_id = p.track_id WHERE t.track_key = e.target_key)
           ELSE 0 END AS plays_removed
FROM erasures e
