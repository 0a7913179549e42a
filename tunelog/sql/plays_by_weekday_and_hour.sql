-- reads clean tables
SELECT CAST(isodow(played_at) AS INTEGER) AS weekday, CAST(hour(played_at) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays WHERE played_at IS NOT NULL
GROUP BY 1, 2
