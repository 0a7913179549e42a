-- reads clean tables
SELECT a.artist_id, a.artist_key, a.artist_name,
       (SELECT count(*) FROM tracks t WHERE t.artist_id = a.artist_id) AS tracks,
       (SELECT count(*) FROM plays p JOIN tracks t ON t.track_id = p.track_id WHERE t.artist_id = a.artist_id) AS plays,
       (SELECT count(DISTINCT p.user_id) FROM plays p JOIN tracks t ON t.track_id = p.track_id WHERE t.artist_id = a.artist_id) AS listeners
FROM artists a
