-- reads clean tables
SELECT CASE WHEN lower(strip_accents(country)) IS NULL THEN 'UNKNOWN' ELSE min(country) END AS country,
       count(DISTINCT user_id) AS users
FROM users GROUP BY lower(strip_accents(country))
