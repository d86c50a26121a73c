WITH windows AS (
    SELECT app_id, epoch_us(arrived_at) // 600000000 * 600000 AS window_start_ms,
        count(*) AS n_errors
    FROM messages WHERE is_error AND app_id IS NOT NULL GROUP BY ALL
)
SELECT w.app_id, w.window_start_ms, w.n_errors,
    coalesce(sum(earlier.n_errors), 0)::BIGINT AS previous_hour,
    w.n_errors >= 5 AND 2 * w.n_errors > previous_hour AS alert
FROM windows w LEFT JOIN windows earlier
    ON earlier.app_id = w.app_id
    AND w.window_start_ms - earlier.window_start_ms BETWEEN 1 AND 3600000
GROUP BY w.app_id, w.window_start_ms, w.n_errors
