SELECT day, city_label AS city,
    count(*) FILTER (origin = 'archive') AS archive_count,
    count(*) FILTER (origin = 'topic') AS topic_count,
    count(*) AS click_count
FROM counted
WHERE origin = 'topic' OR origin = 'archive' AND coalesce(
    bucket_path < (SELECT strftime(min(arrived_at), '%Y%m/%d/%H%M') FROM log_messages), true)
GROUP BY day, city_label
