SELECT app_id, date::VARCHAR AS day, current_page, count(*) AS n_views,
    count(DISTINCT user_id) AS n_visitors,
    count(*) FILTER (page_visit_index = 0 AND page_view_cnt > 0) AS n_entries,
    count(*) FILTER (next_page IS NULL OR next_page = '') AS n_exits,
    avg(stay_secs) FILTER (stay_secs BETWEEN 1 AND 86400) AS mean_stay_secs
FROM visits WHERE app_id IS NOT NULL AND current_page IS NOT NULL AND ms IS NOT NULL
GROUP BY ALL
