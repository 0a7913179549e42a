-- reads clean tables
, ordered AS (
    SELECT user_id, played_at,
           lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at, play_id) AS prev_at
    FROM plays WHERE played_at IS NOT NULL AND user_id IS NOT NULL
), per_user AS (
    SELECT user_id, count(*) AS plays,
           count(*) FILTER (WHERE prev_at IS NULL OR epoch_us(played_at) - epoch_us(prev_at) > 30 * 60000000) AS sessions
    FROM ordered GROUP BY user_id
)
SELECT user_id, plays, sessions, round(plays / sessions, 4) AS plays_per_session FROM per_user
