WITH launches AS MATERIALIZED (
    SELECT app_id, ms, active_time_ms FROM startups
    WHERE app_id IS NOT NULL AND ms IS NOT NULL AND active_time_ms BETWEEN 1 AND 86400000
), moments AS (
    -- The number in use can only rise at a start, or stand at its height at midnight.
    SELECT app_id, ms AS at_ms FROM launches
    UNION SELECT app_id, (ms // 86400000 + 1) * 86400000 FROM launches
), loads AS (
    SELECT m.app_id, at_ms, count(*) AS in_use
    FROM moments m JOIN launches l
        ON l.app_id = m.app_id AND at_ms >= l.ms AND at_ms < l.ms + active_time_ms
    GROUP BY ALL
)
SELECT app_id, make_timestamp(at_ms * 1000)::DATE::VARCHAR AS day, max(in_use) AS peak_sessions,
    first(at_ms ORDER BY in_use DESC, at_ms) AS peak_at_ms
FROM loads GROUP BY ALL
