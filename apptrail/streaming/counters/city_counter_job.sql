SELECT row_key, sum(total)::BIGINT AS click_count
FROM (
    SELECT row_key, total FROM totals WHERE col_family = 'info' AND qualifier = 'count'
    UNION ALL
    SELECT city_label || '_' || day, 1
    FROM counted LEFT JOIN job_positions USING (topic, partition_id)
    WHERE origin = 'topic' AND msg_offset >= coalesce(stored_offset, 0))
GROUP BY row_key
