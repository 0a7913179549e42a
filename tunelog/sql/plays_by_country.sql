-- reads clean tables
SELECT CASE WHEN lower(strip_accents(u.country)) IS NULL THEN 'UNKNOWN' ELSE min(u.country) END AS country,
       count(*) AS plays
FROM plays p JOIN distinct_users u ON u.user_id = p.user_id
GROUP BY lower(strip_accents(u.country))
