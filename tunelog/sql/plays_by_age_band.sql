-- reads clean tables
SELECT CASE WHEN u.age <> 0 THEN CAST(floor(u.age / 10) * 10 AS INTEGER) END AS age_band,
       count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM plays p JOIN distinct_users u ON u.user_id = p.user_id
GROUP BY 1
