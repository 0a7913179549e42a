WITH first AS (
    SELECT file_name, line_no, min(received_at) AS received_at, arg_min(line, received_at) AS line
    FROM scrobble_feed GROUP BY file_name, line_no
), parts AS (
    SELECT received_at, string_split(line, chr(9)) AS f FROM first WHERE line <> ''
), seen AS (
    SELECT f[1] AS user_key, min(received_at) AS first_received_at FROM parts WHERE len(f) = 6 AND f[1] <> '' GROUP BY f[1]
), changed AS (
    SELECT user_key, min(changed_at) AS profile_at FROM profile_changes GROUP BY user_key
)
SELECT s.user_key, s.first_received_at, c.profile_at
FROM seen s LEFT JOIN changed c ON c.user_key = s.user_key
WHERE s.user_key NOT IN (SELECT user_key FROM profiles)
  AND (c.profile_at IS NULL OR c.profile_at > s.first_received_at)
