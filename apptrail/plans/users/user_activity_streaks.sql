WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY app_id, user_id ORDER BY date) - 1 AS absence
    FROM (SELECT DISTINCT app_id, user_id, date FROM user_startups)
), streaks AS (
    SELECT *, max(date) FILTER (absence IS DISTINCT FROM 0)
        OVER (PARTITION BY app_id, user_id ORDER BY date) AS began
    FROM days
)
SELECT app_id, user_id, count(*) AS active_days, max(date - began) + 1 AS longest_streak,
    first(began ORDER BY date - began DESC, began)::VARCHAR AS streak_start,
    coalesce(max(absence), 0) AS longest_absence
FROM streaks GROUP BY app_id, user_id
