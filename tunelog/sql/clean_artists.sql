-- reads clean tables
SELECT * FROM artists
