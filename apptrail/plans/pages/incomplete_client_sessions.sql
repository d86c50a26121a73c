WITH linked AS (
    SELECT *, page_view_cnt = lag(page_view_cnt) OVER in_time AND (
        page_visit_index > lag(page_visit_index) OVER in_time
        OR page_visit_index = lag(page_visit_index) OVER in_time AND ms = lag(ms) OVER in_time
    ) AS continues
    FROM user_visits WHERE page_visit_index >= 0 AND page_visit_index < page_view_cnt
    WINDOW in_time AS (PARTITION BY app_id, user_id ORDER BY ms, log_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY app_id, user_id ORDER BY ms, log_id) AS session_no
    FROM linked
), sessions AS (
    SELECT app_id, min(date) AS date,
        max(page_view_cnt) - count(DISTINCT page_visit_index) AS missing
    FROM numbered GROUP BY app_id, user_id, session_no
)
SELECT app_id, date::VARCHAR AS day, count(*) AS n_sessions,
    count(*) FILTER (missing = 0) AS n_complete, sum(missing)::BIGINT AS n_missing_views
FROM sessions GROUP BY ALL
