-- reads clean tables
SELECT min(artist_name) AS artist_name, count(*) AS artists, count(DISTINCT artist_name) AS spellings
FROM artists WHERE artist_name IS NOT NULL
GROUP BY lower(strip_accents(artist_name)) HAVING count(*) >= 2
