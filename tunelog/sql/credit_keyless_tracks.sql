-- reads clean tables
, loose AS (
    SELECT t.track_id, a.artist_id AS pooled_id, k.artist_name, lower(strip_accents(k.artist_name)) AS name_key
    FROM tracks t JOIN artists a ON a.artist_id = t.artist_id AND a.artist_key IS NULL
    JOIN track_first f ON f.track_key = t.track_key JOIN kept k ON k.seq = f.first_seq
), keyed AS (
    SELECT lower(strip_accents(artist_name)) AS name_key, min(artist_id) AS artist_id, arg_min(artist_name, artist_id) AS artist_name
    FROM artists WHERE artist_key IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1
), unknown AS (
    SELECT name_key, min(track_id) AS track_id, arg_min(artist_name, track_id) AS artist_name
    FROM loose WHERE name_key IS NOT NULL AND name_key NOT IN (SELECT name_key FROM keyed) GROUP BY name_key
), owners AS (
    SELECT * FROM keyed
    UNION ALL
    SELECT name_key, (SELECT max(artist_id) FROM artists) + row_number() OVER (ORDER BY track_id), artist_name FROM unknown
)
SELECT l.track_id, coalesce(o.artist_id, l.pooled_id) AS artist_id, o.artist_name
FROM loose l LEFT JOIN owners o ON o.name_key = l.name_key
