SELECT app_id, date::VARCHAR AS day, app_version, count(*) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY app_id, date) AS share
FROM (
    SELECT * FROM user_startups WHERE app_version IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, user_id, date ORDER BY ms DESC, log_id DESC) = 1)
GROUP BY app_id, date, app_version
