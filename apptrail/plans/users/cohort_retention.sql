WITH members AS (
    SELECT *, min(date) OVER (PARTITION BY app_id, user_id) AS cohort FROM user_startups
), cohorts AS (
    SELECT app_id, cohort, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL
)
SELECT app_id, cohort::VARCHAR AS cohort_day, (date - cohort)::INTEGER AS day_offset, cohort_size,
    count(DISTINCT user_id) AS retained_users, retained_users / cohort_size AS retention
FROM members JOIN cohorts USING (app_id, cohort)
GROUP BY app_id, cohort, date, cohort_size
