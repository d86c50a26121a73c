SELECT topic, partition_id, msg_offset, user_id, app_id, app_platform, error_major, error_detail,
    create_time_ms
FROM messages WHERE is_error
