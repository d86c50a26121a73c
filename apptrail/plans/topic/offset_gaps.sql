SELECT topic, partition_id,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS from_offset,
    msg_offset AS until_offset, until_offset - from_offset AS n_missing,
    epoch_us(arrived_at) // 1000 AS resumed_ms
FROM log_messages QUALIFY n_missing > 0
