SELECT group_id, topic, partition_id, from_offset,
    coalesce(max(msg_offset + 1) FILTER (is_read), from_offset) AS until_offset,
    count(*) FILTER (is_read) AS n_messages,
    count(*) FILTER (is_read AND CASE group_id
        WHEN 'archiver' THEN msg_value IS NOT NULL
        WHEN 'counter_all' THEN is_startup AND has_date
        ELSE is_startup AND has_date AND has_marker AND NOT lacks_required END) AS n_used,
    (n_messages + per_batch - 1) // per_batch AS n_batches
FROM (SELECT *, coalesce(stored_offset, 0) AS from_offset, msg_offset >= from_offset AS is_read
      FROM messages LEFT JOIN job_positions USING (topic, partition_id)),
    (VALUES ('counter_all', 300), ('counter_validated', 500), ('archiver', NULL))
        AS members (group_id, per_batch)
GROUP BY group_id, topic, partition_id, from_offset, per_batch
