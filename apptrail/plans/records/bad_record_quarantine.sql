SELECT topic, partition_id, msg_offset,
    coalesce(fault, CASE WHEN has_date THEN 'counted' ELSE 'bad_time' END) AS label_all,
    CASE WHEN NOT has_marker THEN 'no_marker'
         WHEN fault IS NOT NULL THEN fault
         WHEN lacks_required THEN 'missing_required'
         WHEN has_date THEN 'counted' ELSE 'bad_time' END AS label_validated
FROM (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN list_has_any(keys, ['errorMajor', 'currentPage']) THEN 'other_kind'
                   WHEN NOT only_startup_keys THEN 'unknown_field'
                   WHEN NOT startup_numbers_convert THEN 'bad_type' END AS fault
    FROM messages)
