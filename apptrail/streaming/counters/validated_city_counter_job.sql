SELECT row_key, sum(total)::BIGINT AS click_count
FROM (
    SELECT row_key, total FROM totals
    WHERE col_family = 'StatisticData' AND qualifier = 'clickCount'
    UNION ALL
    SELECT day || '_' || city_label, 1
    FROM validated LEFT JOIN job_positions USING (topic, partition_id)
    WHERE msg_offset >= coalesce(stored_offset, 0))
GROUP BY row_key
