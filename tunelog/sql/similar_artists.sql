-- reads clean tables
, listens AS (
    SELECT DISTINCT t.artist_id, p.user_id FROM plays p JOIN tracks t ON t.track_id = p.track_id WHERE p.user_id IS NOT NULL
), sizes AS (
    SELECT artist_id, count(*) AS listeners FROM listens GROUP BY artist_id
), pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared
    FROM listens a JOIN listens b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id HAVING count(*) >= 3
), scored AS (
    SELECT p.*, p.shared / (x.listeners + y.listeners - p.shared) AS similarity
    FROM pairs p JOIN sizes x ON x.artist_id = p.artist_id JOIN sizes y ON y.artist_id = p.similar_artist_id
)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id) AS INTEGER) AS rank,
       similar_artist_id, shared, similarity
FROM scored QUALIFY rank <= 10
