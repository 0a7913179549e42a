-- reads clean tables
, older AS (
    SELECT DISTINCT user_id FROM distinct_users
    WHERE age > (SELECT avg(age) FROM distinct_users WHERE age <> 0)
), qualifying AS (
    SELECT count(*) AS n FROM plays p WHERE p.user_id IN (SELECT user_id FROM older)
)
SELECT CASE WHEN n = 0 THEN NULL
            ELSE CAST((2000000 * n + (SELECT count(*) FROM plays)) // (2 * (SELECT count(*) FROM plays)) AS DOUBLE) / 10000
       END AS share_pct
FROM qualifying
