WITH events AS (
    SELECT app_id, user_id, line_no,
        CASE WHEN is_startup THEN 'startup' WHEN is_error THEN 'error' ELSE 'page' END AS kind,
        CASE WHEN is_startup THEN start_time_ms ELSE create_time_ms END AS ms
    FROM messages
    WHERE (is_startup OR is_error OR is_page) AND app_id IS NOT NULL AND user_id IS NOT NULL
), paused AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY app_id, user_id ORDER BY ms, line_no) AS pause
    FROM events WHERE ms BETWEEN 1 AND 253402214399999
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000)
        OVER (PARTITION BY app_id, user_id ORDER BY ms, line_no) AS session_no
    FROM paused
)
SELECT app_id, user_id, min(ms) AS start_ms, max(ms) AS end_ms,
    count(*) FILTER (kind = 'startup') AS n_startups,
    count(*) FILTER (kind = 'page') AS n_views,
    count(*) FILTER (kind = 'error') AS n_errors
FROM numbered GROUP BY app_id, user_id, session_no
