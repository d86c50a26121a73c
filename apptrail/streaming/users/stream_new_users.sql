SELECT app_id, user_id, epoch_us(arrived_at) // 1000 AS first_arrival_ms, city, app_version
FROM messages ANTI JOIN startup_logs USING (app_id, user_id)
WHERE is_startup AND app_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY app_id, user_id ORDER BY arrived_at, topic, partition_id, msg_offset) = 1
