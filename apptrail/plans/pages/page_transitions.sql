SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY app_id, current_page) AS share
FROM (
    SELECT app_id, current_page, coalesce(next_page, '') AS next_page, count(*) AS n_moves
    FROM visits WHERE app_id IS NOT NULL AND current_page IS NOT NULL GROUP BY 1, 2, 3)
