-- reads feed plays
SELECT date_trunc('hour', played_at) AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM feed_plays WHERE played_at IS NOT NULL
GROUP BY 1
