-- reads clean tables
SELECT 'users' AS table_name, 'gender' AS column_name, user_id AS row_id, CAST(length(gender) AS INTEGER) AS length FROM users WHERE length(gender) > 1
UNION ALL SELECT 'users', 'country', user_id, length(country) FROM users WHERE length(country) > 40
UNION ALL SELECT 'artists', 'artist_key', artist_id, length(artist_key) FROM artists WHERE length(artist_key) > 36
UNION ALL SELECT 'artists', 'artist_name', artist_id, length(artist_name) FROM artists WHERE length(artist_name) > 100
UNION ALL SELECT 'tracks', 'track_key', track_id, length(track_key) FROM tracks WHERE length(track_key) > 36
UNION ALL SELECT 'tracks', 'track_name', track_id, length(track_name) FROM tracks WHERE length(track_name) > 140
