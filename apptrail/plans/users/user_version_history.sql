WITH changes AS (
    SELECT *, app_version IS DISTINCT FROM
        lag(app_version) OVER (PARTITION BY app_id, user_id ORDER BY ms, log_id) AS is_change
    FROM user_startups WHERE app_version IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY app_id, user_id ORDER BY ms, log_id)
        AS period_no
    FROM changes
)
SELECT app_id, user_id, period_no, app_version, min(ms) AS valid_from_ms,
    lead(min(ms)) OVER (PARTITION BY app_id, user_id ORDER BY period_no) AS valid_to_ms,
    count(*) AS n_startups
FROM numbered GROUP BY app_id, user_id, period_no, app_version
