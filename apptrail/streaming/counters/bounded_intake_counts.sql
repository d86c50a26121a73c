SELECT day, city_label AS city, count(*) AS click_count FROM validated GROUP BY ALL
