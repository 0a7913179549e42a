-- reads clean tables
SELECT min(a.artist_name) AS artist_name, count(DISTINCT p.user_id) AS listeners, count(*) AS plays
FROM plays p JOIN tracks t ON t.track_id = p.track_id JOIN artists a ON a.artist_id = t.artist_id
GROUP BY lower(strip_accents(a.artist_name))
