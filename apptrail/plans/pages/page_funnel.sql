WITH views AS (
    SELECT DISTINCT app_id, user_id, current_page, ms FROM user_visits
        WHERE current_page IS NOT NULL
), step_1 AS (
    SELECT app_id, user_id, ms AS began, ms AS reached FROM views WHERE current_page = 'cart'
), step_2 AS (
    SELECT app_id, user_id, began, min(ms) AS reached FROM step_1 JOIN views USING (app_id, user_id)
    WHERE current_page = 'checkout' AND ms > step_1.reached AND ms <= began + 3600000 GROUP BY ALL
), step_3 AS (
    SELECT app_id, user_id, began, min(ms) AS reached FROM step_2 JOIN views USING (app_id, user_id)
    WHERE current_page = 'payment' AND ms > step_2.reached AND ms <= began + 3600000 GROUP BY ALL
), step_4 AS (
    SELECT app_id, user_id, began, min(ms) AS reached FROM step_3 JOIN views USING (app_id, user_id)
    WHERE current_page = 'order_done' AND ms > step_3.reached AND ms <= began + 3600000 GROUP BY ALL
), users AS (
    SELECT app_id, step_no, page, count(DISTINCT user_id) AS n_users
    FROM (SELECT DISTINCT app_id FROM views)
    CROSS JOIN (VALUES (1, 'cart'), (2, 'checkout'), (3, 'payment'), (4, 'order_done'))
        AS steps(step_no, page)
    LEFT JOIN (
        SELECT 1 AS step_no, * FROM step_1 UNION ALL SELECT 2, * FROM step_2
        UNION ALL SELECT 3, * FROM step_3 UNION ALL SELECT 4, * FROM step_4) USING (app_id, step_no)
    GROUP BY ALL
)
SELECT *, n_users / nullif(lag(n_users) OVER (PARTITION BY app_id ORDER BY step_no), 0)
    AS conversion
FROM users
