SELECT app_id, date::VARCHAR AS day, count(*) AS n_startups,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (date = first_date) AS new_users
FROM (SELECT *, min(date) OVER (PARTITION BY app_id, user_id) AS first_date FROM user_startups)
GROUP BY app_id, date
