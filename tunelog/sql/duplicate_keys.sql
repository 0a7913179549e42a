-- reads clean tables
SELECT 'users' AS table_name, user_id AS key_value, count(*) AS copies FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'tracks', track_id, count(*) FROM tracks GROUP BY track_id HAVING count(*) > 1
UNION ALL SELECT 'plays', play_id, count(*) FROM plays GROUP BY play_id HAVING count(*) > 1
