SELECT app_id, user_id, count(*) AS n_startups, min(ms) AS first_start_ms, max(ms) AS last_start_ms,
    first(city ORDER BY ms DESC, city DESC) FILTER (city IS NOT NULL) AS last_city,
    first(app_version ORDER BY ms DESC, app_version DESC) FILTER (app_version IS NOT NULL)
        AS last_version,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
         ELSE 'unchanged' END AS status
FROM (
    SELECT app_id, user_id, ms, city, app_version, false AS is_new FROM user_startups
    UNION ALL
    SELECT app_id, user_id, start_time_ms, city, app_version, true FROM messages
    WHERE is_startup AND app_id IS NOT NULL AND user_id IS NOT NULL
        AND start_time_ms BETWEEN 1 AND 253402214399999)
GROUP BY app_id, user_id
