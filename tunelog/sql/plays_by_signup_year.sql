-- reads clean tables
SELECT CAST(year(u.signup_date) AS INTEGER) AS signup_year, count(*) AS plays, count(DISTINCT p.user_id) AS listeners
FROM plays p JOIN distinct_users u ON u.user_id = p.user_id
GROUP BY 1
