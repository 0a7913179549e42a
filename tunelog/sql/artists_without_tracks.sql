-- reads clean tables
SELECT * FROM artists WHERE artist_id NOT IN (SELECT artist_id FROM tracks WHERE artist_id IS NOT NULL)
