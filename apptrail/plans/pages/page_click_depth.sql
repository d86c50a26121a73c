WITH RECURSIVE links AS (
    SELECT DISTINCT app_id, current_page, nullif(next_page, '') AS next_page
    FROM visits WHERE app_id IS NOT NULL AND current_page != ''
), app_pages AS (
    SELECT app_id, current_page AS page FROM links
    UNION SELECT app_id, next_page FROM links WHERE next_page IS NOT NULL
), reached(app_id, page, depth) USING KEY (app_id, page) AS (
    SELECT app_id, page, 0 FROM app_pages WHERE page = 'home'
    UNION
    SELECT l.app_id, l.next_page, r.depth + 1
    FROM reached r JOIN links l ON l.app_id = r.app_id AND l.current_page = r.page
    ANTI JOIN recurring.reached seen ON seen.app_id = l.app_id AND seen.page = l.next_page
    WHERE l.next_page IS NOT NULL
)
SELECT app_id, page, depth FROM app_pages LEFT JOIN reached USING (app_id, page)
