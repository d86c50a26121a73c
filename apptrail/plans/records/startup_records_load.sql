SELECT topic, partition_id, msg_offset, user_id, app_id, app_platform, app_version,
    start_time_ms, active_time_ms, city
FROM messages WHERE is_startup
