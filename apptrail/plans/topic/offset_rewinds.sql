SELECT commit_id, group_id, c.topic, c.partition_id, until_offset, previous_offset,
    count(msg_offset) AS n_replayed
FROM (
    SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, partition_id ORDER BY commit_id)
        AS previous_offset
    FROM offset_commits QUALIFY until_offset < previous_offset) c
LEFT JOIN log_messages m ON m.topic = c.topic AND m.partition_id = c.partition_id
    AND msg_offset >= until_offset AND msg_offset < previous_offset
GROUP BY ALL
