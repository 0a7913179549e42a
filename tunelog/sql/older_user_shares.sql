-- reads clean tables
, older AS (
    SELECT DISTINCT user_id FROM distinct_users
    WHERE age > (SELECT avg(age) FROM distinct_users WHERE age <> 0)
)
SELECT p.user_id,
       CAST((2000000 * count(*) + (SELECT count(*) FROM plays)) // (2 * (SELECT count(*) FROM plays)) AS DOUBLE) / 10000 AS share_pct
FROM plays p WHERE p.user_id IN (SELECT user_id FROM older)
GROUP BY p.user_id
