SELECT month, grouping(app_id, app_platform, city)::INTEGER AS rolled_up, app_id, app_platform,
    city,
    count(*) AS n_startups, count(DISTINCT user_id) AS n_users
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM startups WHERE ms IS NOT NULL)
GROUP BY month, CUBE (app_id, app_platform, city)
