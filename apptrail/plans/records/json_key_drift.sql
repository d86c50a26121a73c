SELECT kind, key AS json_key,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
    count(*) AS n_messages, epoch_us(min(arrived_at)) // 1000 AS first_seen_ms,
    kind != 'unknown' AND key IN ('userId', 'appId', 'appPlatform')
        OR kind = 'startup' AND key IN ('appVersion', 'startTimeInMs', 'activeTimeInMs', 'city')
        OR kind = 'error' AND key IN ('errorMajor', 'errorInDetail', 'createTimeInMs')
        OR kind = 'page' AND key IN ('pageViewCntInSession', 'currentPage', 'pageVisitIndex',
                                     'nextPage', 'stayDurationInSecs', 'createTimeInMs') AS known
FROM json_entries JOIN (
    SELECT line_no, arrived_at,
        CASE WHEN list_contains(keys, 'errorMajor') THEN 'error'
             WHEN list_contains(keys, 'currentPage') THEN 'page'
             WHEN list_contains(keys, 'appVersion') THEN 'startup' ELSE 'unknown' END AS kind
    FROM messages) USING (line_no)
GROUP BY ALL
