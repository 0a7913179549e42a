-- reads clean tables
SELECT t.track_id, t.track_key, t.track_name, a.artist_name, count(*) AS plays
FROM plays p JOIN tracks t ON t.track_id = p.track_id LEFT JOIN artists a ON a.artist_id = t.artist_id
GROUP BY t.track_id, t.track_key, t.track_name, a.artist_name
ORDER BY plays DESC, t.track_id
LIMIT 15
