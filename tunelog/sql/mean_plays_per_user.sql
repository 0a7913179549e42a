-- reads clean tables
SELECT CAST(round(avg(n)) AS BIGINT) AS mean_plays FROM (SELECT user_id, count(*) AS n FROM plays GROUP BY user_id) AS g
