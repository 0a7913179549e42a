WITH kept AS (
    SELECT seq, user_key, played_text,
           NULLIF(artist_key, '') AS artist_key, NULLIF(artist_name, '') AS artist_name,
           track_key, NULLIF(track_name, '') AS track_name
    FROM scrobbles
    WHERE track_key IS NOT NULL AND track_key <> ''
),
artist_first AS (
    SELECT artist_key, min(seq) AS first_seq FROM kept GROUP BY artist_key
),
artists AS (
    SELECT CAST(row_number() OVER (ORDER BY f.first_seq) AS BIGINT) AS artist_id, f.artist_key, k.artist_name
    FROM artist_first f JOIN kept k ON k.seq = f.first_seq
),
track_first AS (
    SELECT track_key, min(seq) AS first_seq FROM kept GROUP BY track_key
),
tracks AS (
    SELECT CAST(row_number() OVER (ORDER BY f.first_seq) AS BIGINT) AS track_id, f.track_key, k.track_name, a.artist_id
    FROM track_first f
    JOIN kept k ON k.seq = f.first_seq
    LEFT JOIN artists a ON a.artist_key IS NOT DISTINCT FROM k.artist_key
),
plays AS (
    SELECT CAST(row_number() OVER (ORDER BY k.seq) AS BIGINT) AS play_id,
           CASE WHEN regexp_full_match(right(NULLIF(k.user_key, ''), 6), '[0-9]+')
                THEN CAST(right(k.user_key, 6) AS BIGINT) END AS user_id,
           t.track_id,
           CASE WHEN regexp_full_match(k.played_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN TRY_CAST(substr(k.played_text, 1, 19) AS TIMESTAMP) END AS played_at
    FROM kept k JOIN tracks t ON t.track_key = k.track_key
),
users AS (
    SELECT CASE WHEN regexp_full_match(substr(NULLIF(user_key, ''), 6), '[0-9]+')
                THEN CAST(substr(user_key, 6) AS BIGINT) END AS user_id,
           NULLIF(gender, '') AS gender,
           CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age,
           NULLIF(country, '') AS country,
           CASE WHEN regexp_full_match(signup_text, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(signup_text, '%b %d, %Y') AS DATE) END AS signup_date
    FROM profiles
),
distinct_users AS (
    SELECT DISTINCT * FROM users
)
