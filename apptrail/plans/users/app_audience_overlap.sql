WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY app_id) AS audience
    FROM (SELECT DISTINCT app_id, user_id FROM startups
          WHERE app_id IS NOT NULL AND user_id IS NOT NULL)
)
SELECT a.app_id AS app_a, b.app_id AS app_b, a.audience AS users_a, b.audience AS users_b,
    count(*) AS shared_users, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.app_id < b.app_id
GROUP BY a.app_id, b.app_id, a.audience, b.audience
