SELECT DISTINCT user_key,
       CASE WHEN age_text <> '' AND NOT regexp_full_match(age_text, '[+-]?[0-9]+') THEN 'bad_age' ELSE 'bad_signup' END AS reason,
       CASE WHEN age_text <> '' AND NOT regexp_full_match(age_text, '[+-]?[0-9]+') THEN age_text ELSE signup_text END AS value
FROM (SELECT DISTINCT * FROM profiles) AS p
WHERE (age_text <> '' AND NOT regexp_full_match(age_text, '[+-]?[0-9]+'))
   OR (signup_text <> '' AND (NOT regexp_full_match(signup_text, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
                              OR try_strptime(signup_text, '%b %d, %Y') IS NULL))
