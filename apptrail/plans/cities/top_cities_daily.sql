SELECT date::VARCHAR AS day,
    row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, city)::INTEGER AS place,
    city, count(*) AS click_count, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM user_startups WHERE city IS NOT NULL
GROUP BY date, city QUALIFY place <= 10
