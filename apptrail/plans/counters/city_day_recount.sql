SELECT day, city_label AS city, count(*) AS all_count,
    count(*) FILTER (is_validated) AS validated_count
FROM counted WHERE origin = 'topic' GROUP BY day, city_label
