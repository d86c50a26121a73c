WITH paused AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY app_id, user_id, error_major ORDER BY ms) AS pause
    FROM (SELECT DISTINCT app_id, user_id, error_major, ms FROM user_errors
          WHERE error_major IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000)
        OVER (PARTITION BY app_id, user_id, error_major ORDER BY ms) AS chain_no
    FROM paused
)
SELECT app_id, user_id, error_major, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_errors
FROM numbered GROUP BY app_id, user_id, error_major, chain_no HAVING count(*) >= 3
