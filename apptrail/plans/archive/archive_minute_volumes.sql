SELECT strftime(minute, '%Y%m/%d/%H%M') AS bucket_path, n_messages, n_bytes,
    date_diff('minute', lag(minute) OVER (ORDER BY minute), minute) - 1 AS silent_minutes
FROM (
    SELECT date_trunc('minute', arrived_at) AS minute, count(*) AS n_messages,
        sum(octet_length(msg_value) + 2)::BIGINT AS n_bytes
    FROM log_messages WHERE msg_value IS NOT NULL GROUP BY ALL)
