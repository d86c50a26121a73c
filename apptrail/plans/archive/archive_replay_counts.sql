SELECT day, city_label AS city, count(*) AS click_count
FROM counted WHERE origin = 'archive file' AND is_validated GROUP BY day, city_label
