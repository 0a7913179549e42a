-- reads clean tables
SELECT avg(age) AS mean_age, count(*) AS users FROM distinct_users WHERE age <> 0
