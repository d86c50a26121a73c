WITH signed AS (
    SELECT *, regexp_replace(regexp_replace(array_to_string(
        [trim(piece, ' ' || chr(9))
         FOR piece IN string_split(replace(coalesce(error_detail, ''), chr(13), ''), chr(10))[1:3]],
        chr(10)), '0x[0-9a-fA-F]+', '#', 'g'), '[0-9]+', '#', 'g') AS signature
    FROM errors WHERE app_id IS NOT NULL
), weighed AS (
    SELECT *, count(error_major) OVER (PARTITION BY app_id, signature, error_major) AS weight
    FROM signed
)
SELECT app_id, signature, count(*) AS n_errors, count(DISTINCT user_id) AS n_users,
    min(ms) AS first_ms, max(ms) AS last_ms,
    first(error_major ORDER BY weight DESC, error_major) AS top_major
FROM weighed GROUP BY app_id, signature
