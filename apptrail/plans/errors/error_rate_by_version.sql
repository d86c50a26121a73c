WITH launches AS (
    SELECT * FROM user_startups WHERE app_version IS NOT NULL
), attributed AS (
    SELECT e.app_id, s.app_version, s.log_id AS startup_id
    FROM user_errors e LEFT JOIN launches s
        ON s.app_id = e.app_id AND s.user_id = e.user_id AND s.ms <= e.ms
    QUALIFY row_number() OVER (PARTITION BY e.log_id ORDER BY s.ms DESC, s.log_id DESC) = 1
)
SELECT app_id, app_version, count(log_id) AS n_startups, count(*) - count(log_id) AS n_errors,
    count(DISTINCT startup_id) AS n_failed, n_failed / nullif(n_startups, 0) AS failure_rate
FROM (SELECT app_id, app_version, log_id FROM launches UNION ALL BY NAME SELECT * FROM attributed)
GROUP BY app_id, app_version
