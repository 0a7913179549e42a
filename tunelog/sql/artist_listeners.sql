-- reads clean tables
SELECT count(DISTINCT p.user_id) AS listeners
FROM plays p JOIN tracks t ON t.track_id = p.track_id JOIN artists a ON a.artist_id = t.artist_id
WHERE lower(strip_accents(a.artist_name)) = lower(strip_accents('Glass Collective'))
