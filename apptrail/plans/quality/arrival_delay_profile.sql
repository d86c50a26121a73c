SELECT kind, received_day, band, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY kind, received_day) AS share
FROM (
    SELECT kind, received_at::DATE::VARCHAR AS received_day,
        epoch_us(received_at) // 1000 - ms AS delay,
        CASE WHEN delay IS NULL THEN 'no_time' WHEN delay < 0 THEN 'future'
             WHEN delay < 60000 THEN 'minute' WHEN delay < 3600000 THEN 'hour'
             WHEN delay < 86400000 THEN 'day' WHEN delay < 604800000 THEN 'week'
             ELSE 'older' END AS band
    FROM (
        SELECT 'startup' AS kind, received_at, ms FROM startups
        UNION ALL SELECT 'page', received_at, ms FROM visits
        UNION ALL SELECT 'error', received_at, ms FROM errors))
GROUP BY kind, received_day, band
