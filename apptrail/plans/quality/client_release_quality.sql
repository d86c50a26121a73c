SELECT app_id, app_platform, app_version, count(*) AS n_records,
    count(*) - count(user_id) AS n_no_user, count(*) - count(city) AS n_no_city,
    count(*) FILTER (NOT has_date) AS n_bad_time,
    avg((has_date AND user_id IS NOT NULL AND city IS NOT NULL AND app_id IS NOT NULL)::INTEGER)
        AS valid_share
FROM (
    SELECT *, coalesce(start_time_ms BETWEEN -12219206400000 AND 253402214399999, false) AS has_date
    FROM startups)
GROUP BY app_id, app_platform, app_version
