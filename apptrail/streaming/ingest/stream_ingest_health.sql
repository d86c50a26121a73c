SELECT topic, partition_id, epoch_ms(date_trunc('hour', arrived_at)) AS hour_start_ms,
    count(*) AS n_messages,
    count(*) FILTER (kind = 'startup') AS n_startups,
    count(*) FILTER (kind = 'error') AS n_errors,
    count(*) FILTER (kind = 'page') AS n_views,
    count(*) FILTER (kind IS NULL) AS n_unusable,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS n_bytes
FROM (
    SELECT *, CASE WHEN is_startup AND has_date THEN 'startup'
                   WHEN is_error THEN 'error' WHEN is_page THEN 'page' END AS kind
    FROM messages)
GROUP BY ALL
