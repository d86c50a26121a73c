SELECT strftime(timezone('Asia/Shanghai', timezone('UTC', make_timestamp(start_time_ms * 1000))),
                '%Y-%m-%d') AS day,
    city_label AS city, count(*) AS click_count
FROM validated GROUP BY 1, 2
