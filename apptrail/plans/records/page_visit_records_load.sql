SELECT topic, partition_id, msg_offset, user_id, app_id, app_platform,
    coalesce(page_view_cnt, 0)::INTEGER AS page_view_cnt,
    current_page,
    coalesce(page_visit_index, 0)::INTEGER AS page_visit_index,
    next_page,
    CASE WHEN list_contains(keys, 'stayDurationInSecs') THEN stay_secs ELSE 0 END AS stay_secs,
    CASE WHEN list_contains(keys, 'createTimeInMs') THEN create_time_ms ELSE 0 END AS create_time_ms
FROM messages WHERE is_page
