SELECT window_start_ms,
    row_number() OVER (PARTITION BY window_start_ms ORDER BY click_count DESC, city)::INTEGER
        AS place,
    city, click_count
FROM (
    SELECT (floor(start_time_ms / 600000)::BIGINT - back) * 600000 AS window_start_ms,
        city_label AS city, count(*) AS click_count
    FROM validated, range(6) AS windows(back) GROUP BY ALL)
QUALIFY place <= 5
