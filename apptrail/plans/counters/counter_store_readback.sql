SELECT part.day, part.city,
    max(total) FILTER (col_family = 'info') AS all_count,
    max(total) FILTER (col_family = 'StatisticData') AS validated_count
FROM (
    SELECT *, regexp_extract(row_key, '(?s)^(.*)_(\d{4}-\d\d-\d\d)$', ['city', 'day']) AS part
    FROM totals WHERE col_family = 'info' AND qualifier = 'count'
    UNION ALL BY NAME
    SELECT *, regexp_extract(row_key, '(?s)^(\d{4}-\d\d-\d\d)_(.*)$', ['day', 'city']) AS part
    FROM totals WHERE col_family = 'StatisticData' AND qualifier = 'clickCount')
WHERE try_cast(part.day AS DATE) >= DATE '0001-01-01'
GROUP BY ALL
