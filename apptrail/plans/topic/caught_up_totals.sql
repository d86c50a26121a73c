SELECT row_key, coalesce(total, 0) + coalesce(n_unread, 0) AS click_count
FROM (SELECT * FROM totals WHERE col_family = 'StatisticData' AND qualifier = 'clickCount')
FULL JOIN (
    SELECT day || '_' || city_label AS row_key, count(*) AS n_unread
    FROM validated LEFT JOIN job_positions USING (topic, partition_id)
    WHERE msg_offset >= coalesce(stored_offset, 0)
    GROUP BY ALL) USING (row_key)
