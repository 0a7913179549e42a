-- reads clean tables
, owners AS (
    SELECT t.track_id, a.artist_name, lower(strip_accents(a.artist_name)) AS name_key
    FROM tracks t JOIN artists a ON a.artist_id = t.artist_id
), labels AS (
    SELECT name_key, min(artist_name) AS artist_name FROM owners GROUP BY name_key
), monthly AS (
    SELECT CAST(date_trunc('month', p.played_at) AS DATE) AS month, o.name_key, count(DISTINCT p.user_id) AS listeners
    FROM plays p JOIN owners o ON o.track_id = p.track_id WHERE p.played_at IS NOT NULL GROUP BY ALL
), chart AS (
    SELECT m.month, l.artist_name,
           row_number() OVER (PARTITION BY m.month ORDER BY m.listeners DESC, l.artist_name ASC NULLS LAST) AS position
    FROM monthly m JOIN labels l ON l.name_key IS NOT DISTINCT FROM m.name_key
    QUALIFY position <= 15
), runs AS (
    SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY artist_name ORDER BY month) AS run FROM chart
), lengths AS (
    SELECT artist_name, run, count(*) AS months, min(position) AS best, min(month) AS first FROM runs GROUP BY artist_name, run
)
SELECT artist_name, CAST(sum(months) AS BIGINT) AS chart_months, CAST(min(best) AS INTEGER) AS best_position,
       min(first) AS first_month, max(months) AS longest_run
FROM lengths GROUP BY artist_name
