SELECT topic, partition_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT topic, partition_id, string_split_regex(regexp_replace(
        string_agg(line || chr(10), '' ORDER BY msg_offset), '^\x{FEFF}', ''), '\r\n|\r|\n')[:-2]
        AS lines
    FROM message_lines WHERE msg_value IS NOT NULL GROUP BY topic, partition_id)
