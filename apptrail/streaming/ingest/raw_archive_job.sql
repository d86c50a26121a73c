SELECT bucket_path, unnest(string_split(line, chr(13) || chr(10))) AS line
FROM (
    SELECT bucket_path, line FROM archived
    UNION ALL
    SELECT strftime(arrived_at, '%Y%m/%d/%H%M'), line
    FROM message_lines LEFT JOIN job_positions USING (topic, partition_id)
    WHERE msg_value IS NOT NULL AND msg_offset >= coalesce(stored_offset, 0))
