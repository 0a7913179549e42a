-- reads feed plays
, versions AS (
    SELECT CASE WHEN regexp_full_match(substr(NULLIF(user_key, ''), 6), '[0-9]+') THEN CAST(substr(user_key, 6) AS BIGINT) END AS user_id,
           valid_from, coalesce(valid_from, '0001-01-01'::TIMESTAMP) AS at, min(NULLIF(country, '')) AS country
    FROM (SELECT user_key, NULL::TIMESTAMP AS valid_from, country FROM profiles
          UNION ALL SELECT user_key, changed_at, country FROM profile_changes)
    GROUP BY ALL
), delivered AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(right(NULLIF(f[1], ''), 6), '[0-9]+') THEN CAST(right(f[1], 6) AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN TRY_CAST(substr(f[2], 1, 19) AS TIMESTAMP) END AS played_at
    FROM feed_parts WHERE len(f) = 6 AND f[5] <> ''
)
SELECT d.file_name, d.line_no, d.user_id, d.played_at, v.at IS NOT NULL AS has_profile, v.valid_from, v.country
FROM (SELECT * FROM delivered WHERE user_id IS NOT NULL AND played_at IS NOT NULL) d
ASOF LEFT JOIN (SELECT * FROM versions WHERE user_id IS NOT NULL) v ON d.user_id = v.user_id AND d.played_at >= v.at
