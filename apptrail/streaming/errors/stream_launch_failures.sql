SELECT s.topic, s.partition_id, s.msg_offset, s.app_id, s.user_id, s.app_version,
    count(*) AS n_errors, min(e.create_time_ms) AS first_error_ms
FROM (SELECT * FROM messages WHERE is_startup AND start_time_ms BETWEEN 1 AND 253402214399999) s
JOIN (SELECT * FROM messages WHERE is_error AND create_time_ms BETWEEN 1 AND 253402214399999) e
    ON e.app_id = s.app_id AND e.user_id = s.user_id
    AND e.create_time_ms::HUGEINT - s.start_time_ms BETWEEN 0 AND 60000
GROUP BY ALL
