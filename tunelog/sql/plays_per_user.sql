-- reads clean tables
SELECT user_id, count(*) AS plays, min(played_at) AS first_played, max(played_at) AS last_played
FROM plays GROUP BY user_id
