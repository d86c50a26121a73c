WITH views AS (
    SELECT * FROM user_visits WHERE current_page IS NOT NULL
), attributed AS (
    SELECT e.app_id, v.current_page, e.user_id
    FROM user_errors e JOIN views v
        ON v.app_id = e.app_id AND v.user_id = e.user_id AND v.ms BETWEEN e.ms - 1800000 AND e.ms
    QUALIFY row_number() OVER (PARTITION BY e.log_id ORDER BY v.ms DESC, v.log_id DESC) = 1
)
SELECT app_id, current_page, n_views, count(user_id) AS n_errors,
    count(DISTINCT user_id) AS n_users,
    1000 * count(user_id) / n_views AS errors_per_1000
FROM (SELECT app_id, current_page, count(*) AS n_views FROM views GROUP BY ALL)
LEFT JOIN attributed USING (app_id, current_page)
GROUP BY app_id, current_page, n_views
