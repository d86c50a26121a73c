SELECT topic, partition_id, msg_offset,
    CASE WHEN contains(line, 'appVersion') THEN 'startup'
         WHEN contains(line, 'errorMajor') THEN 'error'
         WHEN contains(line, 'currentPage') THEN 'page'
         ELSE 'unknown' END AS kind
FROM message_lines
