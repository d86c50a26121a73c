SELECT row_key, total AS stored_count, coalesce(recount, total) AS click_count,
    CASE WHEN total IS NULL THEN 'insert' WHEN recount IS NULL THEN 'keep'
         WHEN recount = total THEN 'confirm' ELSE 'update' END AS action
FROM (SELECT * FROM totals WHERE col_family = 'StatisticData' AND qualifier = 'clickCount')
FULL JOIN (
    SELECT day || '_' || city AS row_key, count(*) AS recount
    FROM dated_startups WHERE city IS NOT NULL AND user_id IS NOT NULL AND app_id IS NOT NULL
    GROUP BY ALL) USING (row_key)
