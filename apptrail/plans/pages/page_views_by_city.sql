SELECT app_id, date::VARCHAR AS day, city, count(*) AS n_views, count(DISTINCT user_id) AS n_users
FROM (
    SELECT v.app_id, v.user_id, v.date, s.city
    FROM user_visits v LEFT JOIN user_startups s
        ON s.app_id = v.app_id AND s.user_id = v.user_id AND s.city IS NOT NULL
        AND s.ms BETWEEN v.ms - 86400000 AND v.ms
    QUALIFY row_number() OVER (PARTITION BY v.log_id ORDER BY s.ms DESC, s.log_id DESC) = 1)
GROUP BY ALL
