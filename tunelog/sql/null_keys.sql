-- reads clean tables
SELECT table_name, null_rows FROM (
    SELECT 'users' AS table_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM users
    UNION ALL SELECT 'artists', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
    UNION ALL SELECT 'tracks', count(*) FILTER (WHERE track_id IS NULL) FROM tracks
    UNION ALL SELECT 'plays', count(*) FILTER (WHERE play_id IS NULL) FROM plays
) AS n WHERE null_rows > 0
