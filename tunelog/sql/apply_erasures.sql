-- reads clean tables
, gone_users AS (
    SELECT DISTINCT CAST(substr(target_key, 6) AS BIGINT) AS user_id FROM erasures
    WHERE target_kind = 'user' AND regexp_full_match(substr(target_key, 6), '[0-9]+')
), gone_artists AS (
    SELECT artist_id FROM artists WHERE artist_key IN (SELECT target_key FROM erasures WHERE target_kind = 'artist')
), gone_tracks AS (
    SELECT track_id FROM tracks
    WHERE track_key IN (SELECT target_key FROM erasures WHERE target_kind = 'track')
       OR artist_id IN (SELECT artist_id FROM gone_artists)
), left_users AS (
    SELECT count(*) AS n FROM users WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM gone_users)
), left_artists AS (
    SELECT count(*) AS n FROM artists WHERE artist_id NOT IN (SELECT artist_id FROM gone_artists)
), left_tracks AS (
    SELECT count(*) AS n FROM tracks WHERE track_id NOT IN (SELECT track_id FROM gone_tracks)
), left_plays AS (
    SELECT count(*) AS n FROM plays
    WHERE (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM gone_users))
      AND (track_id IS NULL OR track_id NOT IN (SELECT track_id FROM gone_tracks))
)
SELECT 'users' AS table_name, (SELECT count(*) FROM users) - n AS removed, n AS remaining FROM left_users
UNION ALL SELECT 'artists', (SELECT count(*) FROM artists) - n, n FROM left_artists
UNION ALL SELECT 'tracks', (SELECT count(*) FROM tracks) - n, n FROM left_tracks
UNION ALL SELECT 'plays', (SELECT count(*) FROM plays) - n, n FROM left_plays
