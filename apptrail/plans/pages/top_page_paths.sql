WITH paths AS (
    SELECT app_id, user_id, lag(current_page, 2) OVER in_time AS page_1,
        lag(current_page) OVER in_time AS page_2, current_page AS page_3
    FROM user_visits WHERE current_page IS NOT NULL
    WINDOW in_time AS (PARTITION BY app_id, user_id ORDER BY ms, log_id)
    QUALIFY ms - lag(ms) OVER in_time <= 1800000
        AND lag(ms) OVER in_time - lag(ms, 2) OVER in_time <= 1800000
)
SELECT app_id,
    row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, page_1, page_2, page_3)::INTEGER
        AS place,
    page_1, page_2, page_3, count(*) AS n_paths, count(DISTINCT user_id) AS n_users
FROM paths GROUP BY app_id, page_1, page_2, page_3 QUALIFY place <= 20
