SELECT from_city, city AS to_city, count(*) AS n_moves, count(DISTINCT user_id) AS n_users
FROM (
    SELECT *, lag(city) OVER (PARTITION BY user_id ORDER BY ms, log_id) AS from_city
    FROM startups WHERE user_id IS NOT NULL AND city IS NOT NULL AND ms IS NOT NULL)
WHERE from_city != city GROUP BY ALL
