SELECT app_id, date::VARCHAR AS day, n AS n_startups, list_sum(sorted)::BIGINT AS total_ms,
    list_avg(sorted) AS mean_ms, sorted[(n * 50 + 99) // 100] AS p50_ms,
    sorted[(n * 90 + 99) // 100] AS p90_ms, sorted[(n * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT app_id, date, count(*) AS n, list_sort(list(active_time_ms)) AS sorted
    FROM startups
    WHERE app_id IS NOT NULL AND ms IS NOT NULL AND active_time_ms BETWEEN 0 AND 86400000
    GROUP BY ALL)
