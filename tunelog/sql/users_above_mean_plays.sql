-- reads clean tables
, per_user AS (SELECT user_id, count(*) AS plays FROM plays GROUP BY user_id)
SELECT user_id, plays FROM per_user WHERE plays > (SELECT avg(plays) FROM per_user)
