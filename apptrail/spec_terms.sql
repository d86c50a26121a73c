-- Terms that the jobs' SQL statements share.
WITH
-- Payloads as text. Invalid UTF-8 is cut into characters and maximal invalid sequences, in hex.
message_lines AS (
    SELECT *, coalesce(
        try(decode(msg_value)),
        decode(unhex(array_to_string(
            [CASE WHEN try(decode(unhex(piece))) IS NULL THEN 'EFBFBD' ELSE piece END
             FOR piece IN regexp_extract_all(hex(msg_value),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
                || '|..')], '')))) AS line
    FROM log_messages
),
archived AS (
    SELECT * FROM archive_lines WHERE regexp_full_match(bucket_path, '[0-9]{6}/[0-9]{2}/[0-9]{4}')
),
-- Every line of the topic and of the archive, numbered so that equal lines stay apart.
numbered_lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, * FROM (
        SELECT 'topic' AS origin, * FROM message_lines
        UNION ALL BY NAME
        SELECT 'archive' AS origin, * FROM archived
        UNION ALL BY NAME
        SELECT 'archive file' AS origin, bucket_path,
            unnest(string_split(line, chr(13) || chr(10))) AS line
        FROM archived /* more lines */)
),
-- The JSON object that a line starts with, by the standard grammar for three levels of nesting.
-- In the pattern, ~ stands for white space, @ for a string and %n for a value at level n.
json_objects AS MATERIALIZED (
    SELECT *, nullif(regexp_extract(line,
        replace(replace(replace(replace(replace(
            '^~(\{~(?:@~:~%1~(?:,~@~:~%1~)*)?\})',
            '%1', '(?:%3|\{~(?:@~:~%2~(?:,~@~:~%2~)*)?\}|\[~(?:%2~(?:,~%2~)*)?\])'),
            '%2', '(?:%3|\{~(?:@~:~%3~(?:,~@~:~%3~)*)?\}|\[~(?:%3~(?:,~%3~)*)?\])'),
            '%3', '(?:@|true|false|null|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'),
            '@', '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'),
            '~', '[ \t\r\n]*'), 1), '') AS object
    FROM numbered_lines
),
-- Top-level entries, the last one of each key.
json_entries AS MATERIALIZED (
    SELECT line_no, key, type, value ->> '$' AS text,
        CASE WHEN regexp_full_match(value ->> '$', '\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*')
            THEN try_cast(trunc(try_cast(value ->> '$' AS DECIMAL(38, 18))) AS BIGINT)
        END AS number,
        coalesce(regexp_full_match(value ->> '$', '\s*'), true) AS is_blank
    FROM (SELECT line_no, object FROM json_objects WHERE object IS NOT NULL), json_each(object)
    QUALIFY row_number() OVER (PARTITION BY line_no, key ORDER BY id DESC) = 1
),
json_fields AS (
    SELECT line_no, list(key) AS keys,
        max(text) FILTER (key = 'userId') AS user_id,
        max(text) FILTER (key = 'appId') AS app_id,
        max(text) FILTER (key = 'appPlatform') AS app_platform,
        max(text) FILTER (key = 'appVersion') AS app_version,
        max(number) FILTER (key = 'startTimeInMs') AS start_time_ms,
        max(number) FILTER (key = 'activeTimeInMs') AS active_time_ms,
        max(text) FILTER (key = 'city') AS city,
        max(number) FILTER (key = 'pageViewCntInSession') AS page_view_cnt,
        max(text) FILTER (key = 'currentPage') AS current_page,
        max(number) FILTER (key = 'pageVisitIndex') AS page_visit_index,
        max(text) FILTER (key = 'nextPage') AS next_page,
        max(number) FILTER (key = 'stayDurationInSecs') AS stay_secs,
        max(number) FILTER (key = 'createTimeInMs') AS create_time_ms,
        max(text) FILTER (key = 'errorMajor') AS error_major,
        max(text) FILTER (key = 'errorInDetail') AS error_detail,
        list(key) FILTER (NOT is_blank AND (number IS NULL OR (
            key IN ('pageViewCntInSession', 'pageVisitIndex')
            AND try_cast(number AS INTEGER) IS NULL))) AS not_numbers
    FROM json_entries GROUP BY line_no
),
decoded AS MATERIALIZED (
    SELECT *,
        well_formed AND only_startup_keys AND startup_numbers_convert AS is_startup,
        well_formed AND contains(line, 'errorMajor')
            AND list_has_all(['userId', 'appId', 'appPlatform', 'errorMajor', 'errorInDetail',
                              'createTimeInMs'], keys)
            AND NOT list_contains(not_numbers, 'createTimeInMs') AS is_error,
        well_formed AND contains(line, 'currentPage')
            AND list_has_all(['userId', 'appId', 'appPlatform', 'pageViewCntInSession',
                              'currentPage', 'pageVisitIndex', 'nextPage', 'stayDurationInSecs',
                              'createTimeInMs'], keys)
            AND NOT list_has_any(not_numbers, ['pageViewCntInSession', 'pageVisitIndex',
                                               'stayDurationInSecs', 'createTimeInMs']) AS is_page
    FROM (
        SELECT *,
            list_has_all(['userId', 'appId', 'appPlatform', 'appVersion', 'startTimeInMs',
                          'activeTimeInMs', 'city'], keys) AS only_startup_keys,
            NOT list_has_any(not_numbers, ['startTimeInMs', 'activeTimeInMs'])
                AS startup_numbers_convert,
            coalesce(regexp_matches(line, 'appVersion|errorMajor|currentPage'), false)
                AS has_marker,
            contains(line, 'appVersion') AND (city IS NULL OR user_id IS NULL OR app_id IS NULL)
                AS lacks_required,
            coalesce(start_time_ms BETWEEN -12219206400000 AND 253402214399999, false) AS has_date
        FROM (
            SELECT * REPLACE (coalesce(keys, []) AS keys, coalesce(not_numbers, []) AS not_numbers),
                object IS NOT NULL AS well_formed
            FROM json_objects LEFT JOIN json_fields USING (line_no)))
),
messages AS (SELECT * FROM decoded WHERE origin = 'topic'),
-- Lines that the unfiltered counter counts, from any origin.
counted AS (
    SELECT *, strftime(make_timestamp(start_time_ms * 1000), '%Y-%m-%d') AS day,
        coalesce(city, 'null') AS city_label, has_marker AND NOT lacks_required AS is_validated
    FROM (SELECT * REPLACE (CASE WHEN has_date THEN start_time_ms END AS start_time_ms)
          FROM decoded WHERE is_startup AND has_date)
),
-- Lines from any origin with the kind and the day that the warehouse files them under.
classified AS (
    SELECT *, coalesce(strftime(make_timestamp(
        CASE WHEN ms BETWEEN 1 AND 253402214399999 THEN ms END * 1000), '%Y-%m-%d'),
        'unknown') AS day
    FROM (SELECT *,
            CASE WHEN is_startup THEN 'startup' WHEN is_error THEN 'error' WHEN is_page THEN 'page'
                ELSE 'rejected' END AS kind,
            CASE WHEN is_startup THEN start_time_ms WHEN is_error OR is_page THEN create_time_ms
                END AS ms
          FROM decoded)
),
validated AS (SELECT * FROM counted WHERE origin = 'topic' AND is_validated),
positions AS (
    SELECT group_id, topic, partition_id, arg_max(until_offset, commit_id) AS stored_offset
    FROM offset_commits GROUP BY ALL
),
job_positions AS (SELECT * EXCLUDE (group_id) FROM positions WHERE group_id = 'g1'),
totals AS (
    SELECT row_key, col_family, qualifier, cell_value::BIT::BIGINT AS total
    FROM (SELECT * FROM counter_cells WHERE octet_length(cell_value) = 8)
),
-- The history tables with each log_id once; ms and date are null unless the clock was set.
startups AS (
    SELECT *, make_timestamp(ms * 1000)::DATE AS date FROM (
        SELECT DISTINCT *,
            CASE WHEN start_time_ms BETWEEN 1 AND 253402214399999 THEN start_time_ms END AS ms
        FROM startup_logs)
),
visits AS (
    SELECT *, make_timestamp(ms * 1000)::DATE AS date FROM (
        SELECT DISTINCT *,
            CASE WHEN create_time_ms BETWEEN 1 AND 253402214399999 THEN create_time_ms END AS ms
        FROM page_visit_logs)
),
errors AS (
    SELECT *, make_timestamp(ms * 1000)::DATE AS date FROM (
        SELECT DISTINCT *,
            CASE WHEN create_time_ms BETWEEN 1 AND 253402214399999 THEN create_time_ms END AS ms
        FROM error_logs)
),
user_startups AS (
    SELECT * FROM startups WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND ms IS NOT NULL
),
user_visits AS (
    SELECT * FROM visits WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND ms IS NOT NULL
),
user_errors AS (
    SELECT * FROM errors WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND ms IS NOT NULL
),
dated_startups AS (
    SELECT *, strftime(make_timestamp(dated_ms * 1000), '%Y-%m-%d') AS day FROM (
        SELECT *, CASE WHEN start_time_ms BETWEEN -12219206400000 AND 253402214399999
            THEN start_time_ms END AS dated_ms
        FROM startups)
    WHERE dated_ms IS NOT NULL
)
