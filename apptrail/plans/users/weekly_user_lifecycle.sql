WITH weeks AS (
    SELECT DISTINCT app_id, user_id, date_trunc('week', date)::DATE AS week FROM user_startups
), standing AS (
    SELECT *, week = min(week) OVER (PARTITION BY app_id, user_id) AS is_new,
        (app_id, user_id, week - 7) IN (SELECT (app_id, user_id, week) FROM weeks) AS is_retained,
        (app_id, user_id, week + 7) IN (SELECT (app_id, user_id, week) FROM weeks) AS stays
    FROM weeks
)
SELECT app_id, week::VARCHAR AS week_start, count(*) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_retained) AS retained_users,
    count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_users,
    (SELECT count(*) FROM standing before
     WHERE before.app_id = s.app_id AND before.week = s.week - 7 AND NOT before.stays) AS lost_users
FROM standing s GROUP BY app_id, week
