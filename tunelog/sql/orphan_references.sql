-- reads clean tables
SELECT 'plays' AS table_name, 'user_id' AS column_name, user_id AS key_value, count(*) AS rows
FROM plays WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'plays', 'track_id', track_id, count(*) FROM plays
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM tracks) GROUP BY track_id
UNION ALL
SELECT 'tracks', 'artist_id', artist_id, count(*) FROM tracks
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists) GROUP BY artist_id
