WITH paused AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY app_id, user_id ORDER BY ms, log_id) AS pause
    FROM user_visits WHERE current_page IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000)
        OVER (PARTITION BY app_id, user_id ORDER BY ms, log_id) AS session_no
    FROM paused
)
SELECT app_id, user_id, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_views,
    count(DISTINCT current_page) AS n_pages,
    first(current_page ORDER BY ms, log_id) AS entry_page,
    last(current_page ORDER BY ms, log_id) AS exit_page
FROM numbered GROUP BY app_id, user_id, session_no
