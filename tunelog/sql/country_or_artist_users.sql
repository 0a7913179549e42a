-- reads clean tables
SELECT count(*) AS users FROM (
    SELECT user_id FROM distinct_users WHERE lower(strip_accents(country)) = lower(strip_accents('Spain'))
    UNION
    SELECT p.user_id FROM plays p JOIN tracks t ON t.track_id = p.track_id JOIN artists a ON a.artist_id = t.artist_id
    WHERE lower(strip_accents(a.artist_name)) = lower(strip_accents('Winter Horses'))
) AS u
