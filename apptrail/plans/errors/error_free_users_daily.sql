SELECT app_id, date::VARCHAR AS day, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_error) AS affected_users,
    count(*) FILTER (is_error) AS n_errors, 1 - affected_users / active_users AS error_free_share
FROM (
    SELECT app_id, user_id, date, false AS is_error FROM user_startups
    UNION ALL SELECT app_id, user_id, date, true FROM user_errors)
GROUP BY app_id, date
