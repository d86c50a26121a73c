SELECT day, city_label AS city,
    count(*) FILTER (arrived_at < day::DATE + INTERVAL 25 HOURS) AS on_time_count,
    count(*) FILTER (arrived_at >= day::DATE + INTERVAL 25 HOURS) AS late_count
FROM validated GROUP BY day, city_label
