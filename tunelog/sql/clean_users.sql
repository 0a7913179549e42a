-- reads clean tables
SELECT * FROM users
