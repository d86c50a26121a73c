SELECT row_key, col_family, qualifier, printf('%016X', count(*)) AS value_hex
FROM (
    SELECT coalesce(city, 'null') || '_' || day AS row_key, 'info' AS col_family,
        'count' AS qualifier
    FROM dated_startups
    UNION ALL
    SELECT day || '_' || city, 'StatisticData', 'clickCount'
    FROM dated_startups WHERE city IS NOT NULL AND user_id IS NOT NULL AND app_id IS NOT NULL)
GROUP BY ALL
