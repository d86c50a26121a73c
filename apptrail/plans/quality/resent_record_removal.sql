SELECT first(log_id ORDER BY received_at, log_id) AS log_id,
    user_id, app_id, app_platform, app_version, start_time_ms, active_time_ms, city,
    count(DISTINCT log_id) AS n_sent, count(*) AS n_rows
FROM startup_logs GROUP BY ALL
