-- reads clean tables
SELECT min(track_name) AS track_name, count(*) AS tracks, count(DISTINCT artist_id) AS artists
FROM tracks WHERE track_name IS NOT NULL
GROUP BY lower(strip_accents(track_name)) HAVING count(*) >= 2
