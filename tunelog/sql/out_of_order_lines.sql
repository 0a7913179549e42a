SELECT seq, user_key, played_at, previous_played_at FROM (
    SELECT seq, user_key, played_at, lag(played_at) OVER (PARTITION BY user_key ORDER BY seq) AS previous_played_at
    FROM (
        SELECT seq, user_key,
               CASE WHEN regexp_full_match(played_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                    THEN TRY_CAST(substr(played_text, 1, 19) AS TIMESTAMP) END AS played_at
        FROM scrobbles WHERE user_key <> ''
    ) AS t WHERE played_at IS NOT NULL
) AS l
WHERE played_at > previous_played_at
