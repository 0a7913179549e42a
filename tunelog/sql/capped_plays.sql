-- reads clean tables
SELECT * FROM plays
