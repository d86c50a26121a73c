SELECT day, city_label AS city, count(*) AS click_count, sum(n_lines - 1)::BIGINT AS n_resent
FROM (
    SELECT day, city_label, user_id, app_id, app_platform, app_version, start_time_ms,
        active_time_ms, city, count(*) AS n_lines
    FROM validated GROUP BY ALL)
GROUP BY day, city_label
