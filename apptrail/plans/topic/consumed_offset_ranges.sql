SELECT topic, partition_id, stored_offset, count(read_offset) AS n_messages,
    min(read_offset) AS from_offset,
        coalesce(max(read_offset) + 1, stored_offset, 0) AS until_offset
FROM (
    SELECT *, CASE WHEN msg_offset >= coalesce(stored_offset, 0) THEN msg_offset END AS read_offset
    FROM log_messages FULL JOIN job_positions USING (topic, partition_id))
GROUP BY topic, partition_id, stored_offset
