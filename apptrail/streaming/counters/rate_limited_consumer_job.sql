WITH steps AS (
    SELECT *, CASE WHEN msg_offset >= from_offset THEN (499 + count_if(msg_offset >= from_offset)
        OVER (PARTITION BY topic, partition_id ORDER BY msg_offset))::BIGINT // 500 END AS step
    FROM (SELECT *, coalesce(stored_offset, 0) AS from_offset
          FROM messages LEFT JOIN job_positions USING (topic, partition_id))
)
SELECT batch_no, 'g1' AS group_id, topic, partition_id,
    coalesce(max(msg_offset + 1) FILTER (step <= batch_no), from_offset) AS until_offset,
    count(*) FILTER (step = batch_no) AS n_messages,
    count(*) FILTER (step = batch_no AND is_startup) AS n_startups,
    count(*) FILTER (step > batch_no) AS n_unread
FROM steps, (SELECT DISTINCT step AS batch_no FROM steps WHERE step IS NOT NULL)
GROUP BY batch_no, topic, partition_id, from_offset
