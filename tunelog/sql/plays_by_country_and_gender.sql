-- reads clean tables
, listened AS (
    SELECT lower(strip_accents(u.country)) AS country_key, lower(u.gender) AS gender, u.country, p.user_id
    FROM plays p JOIN distinct_users u ON u.user_id = p.user_id
), labels AS (
    SELECT country_key, min(country) AS label FROM listened GROUP BY country_key
)
SELECT coalesce(l.label, 'UNKNOWN') AS country, x.gender, count(*) AS plays, count(DISTINCT x.user_id) AS listeners
FROM listened x JOIN labels l ON l.country_key IS NOT DISTINCT FROM x.country_key
GROUP BY x.country_key, l.label, x.gender
