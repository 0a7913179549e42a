-- reads clean tables
SELECT * FROM tracks
