WITH used AS (
    SELECT *, timezone('Asia/Shanghai', timezone('UTC', make_timestamp(ms * 1000))) AS clock
    FROM startups WHERE app_id IS NOT NULL AND ms IS NOT NULL
)
SELECT apps.app_id, weekday::INTEGER AS local_weekday, hour::INTEGER AS local_hour,
    count(log_id) AS n_startups, count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT app_id FROM used) apps
CROSS JOIN range(1, 8) AS weekdays(weekday) CROSS JOIN range(24) AS hours(hour)
LEFT JOIN used ON used.app_id = apps.app_id AND isodow(clock) = weekday AND hour(clock) = hour
GROUP BY ALL
