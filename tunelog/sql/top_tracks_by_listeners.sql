-- reads clean tables
SELECT min(t.track_name) AS track_name, count(DISTINCT p.user_id) AS listeners
FROM plays p JOIN tracks t ON t.track_id = p.track_id
GROUP BY lower(strip_accents(t.track_name))
ORDER BY listeners DESC, track_name ASC NULLS LAST
LIMIT 15
