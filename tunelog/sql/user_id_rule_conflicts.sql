WITH keys AS (
    SELECT user_key FROM scrobbles WHERE user_key <> '' UNION SELECT user_key FROM profiles WHERE user_key <> ''
), ids AS (
    SELECT user_key,
           CASE WHEN regexp_full_match(right(user_key, 6), '[0-9]+') THEN TRY_CAST(right(user_key, 6) AS BIGINT) END AS log_rule_id,
           CASE WHEN regexp_full_match(substr(user_key, 6), '[0-9]+') THEN TRY_CAST(substr(user_key, 6) AS BIGINT) END AS profile_rule_id
    FROM keys
)
SELECT * FROM ids WHERE log_rule_id IS DISTINCT FROM profile_rule_id
