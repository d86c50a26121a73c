SELECT d.app_id, d.date::VARCHAR AS day,
    count(DISTINCT user_id) FILTER (s.date = d.date) AS users_1d,
    count(DISTINCT user_id) FILTER (s.date > d.date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT app_id, date FROM user_startups) d
JOIN user_startups s ON s.app_id = d.app_id AND s.date BETWEEN d.date - 29 AND d.date
GROUP BY d.app_id, d.date
