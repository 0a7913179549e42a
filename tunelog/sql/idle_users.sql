-- reads clean tables
SELECT * FROM distinct_users
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM plays WHERE user_id IS NOT NULL)
