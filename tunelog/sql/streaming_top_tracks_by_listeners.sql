-- reads feed plays
SELECT min(track_name) AS track_name, count(DISTINCT user_id) AS listeners
FROM feed_plays
GROUP BY lower(strip_accents(track_name))
ORDER BY listeners DESC, track_name ASC NULLS LAST
LIMIT 15
