SELECT topic, partition_id, msg_offset, line
FROM message_lines LEFT JOIN job_positions USING (topic, partition_id)
WHERE msg_offset >= coalesce(stored_offset, 0)
