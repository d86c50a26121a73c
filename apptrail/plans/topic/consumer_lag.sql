SELECT group_id, topic, partition_id, stored_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (msg_offset >= coalesce(stored_offset, 0)) AS n_unread,
    epoch_us(min(arrived_at) FILTER (msg_offset >= coalesce(stored_offset, 0))) // 1000
        AS oldest_unread_ms,
    CASE WHEN stored_offset IS NULL THEN 'uncommitted'
         WHEN stored_offset < min(msg_offset) THEN 'expired'
         WHEN stored_offset > end_offset THEN 'ahead'
         WHEN n_unread = 0 THEN 'current' ELSE 'behind' END AS status
FROM (SELECT DISTINCT group_id, topic FROM offset_commits)
JOIN log_messages USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_id)
GROUP BY group_id, topic, partition_id, stored_offset
