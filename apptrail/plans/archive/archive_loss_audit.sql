WITH pieces AS (
    SELECT bucket_path, is_expected, unnest(string_split(line, chr(13) || chr(10))) AS piece
    FROM (
        SELECT strftime(arrived_at, '%Y%m/%d/%H%M') AS bucket_path, line, true AS is_expected
        FROM message_lines WHERE msg_value IS NOT NULL
        UNION ALL
        SELECT bucket_path, line, false FROM archived)
), copies AS (
    SELECT bucket_path, count(*) FILTER (is_expected) AS expected,
        count(*) FILTER (NOT is_expected) AS found
    FROM pieces
    WHERE bucket_path BETWEEN (SELECT min(bucket_path) FROM pieces WHERE is_expected)
        AND (SELECT max(bucket_path) FROM pieces WHERE NOT is_expected)
    GROUP BY bucket_path, piece
)
SELECT bucket_path, sum(expected)::BIGINT AS n_expected, sum(found)::BIGINT AS n_archived,
    sum(greatest(expected - found, 0))::BIGINT AS n_missing,
    sum(greatest(found - expected, 0))::BIGINT AS n_extra
FROM copies GROUP BY bucket_path
