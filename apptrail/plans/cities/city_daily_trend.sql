WITH counts AS (
    SELECT city, date, count(*) AS n FROM user_startups WHERE city IS NOT NULL GROUP BY ALL
)
SELECT c.city, c.date::VARCHAR AS day, c.n AS click_count, sum(past.n)::BIGINT AS running_total,
    sum(past.n) FILTER (past.date > c.date - 7) / 7 AS avg_7d,
    c.n - coalesce(max(past.n) FILTER (past.date = c.date - 1), 0) AS day_change
FROM counts c JOIN counts past ON past.city = c.city AND past.date <= c.date
GROUP BY c.city, c.date, c.n
