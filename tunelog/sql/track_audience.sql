-- reads clean tables
SELECT t.track_id, t.track_name, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM tracks t JOIN plays p ON p.track_id = t.track_id
GROUP BY t.track_id, t.track_name
