SELECT topic, partition_id, count(*) AS n_messages, count(*) FILTER (is_bad) AS n_bad,
    first_bad_offset, count(*) FILTER (msg_offset >= first_bad_offset) AS n_blocked,
    first_bad_offset IS NULL AS passed
FROM (
    SELECT *, min(msg_offset) FILTER (is_bad) OVER (PARTITION BY topic, partition_id)
        AS first_bad_offset
    FROM (SELECT *, NOT (is_startup AND has_date OR is_error OR is_page) AS is_bad FROM messages))
GROUP BY topic, partition_id, first_bad_offset
