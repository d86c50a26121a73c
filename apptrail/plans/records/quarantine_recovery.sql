SELECT strftime(make_timestamp(start_time_ms * 1000), '%Y-%m-%d') AS day, city,
    count(*) AS recovered_count
FROM messages
WHERE well_formed AND contains(line, 'appVersion') AND NOT only_startup_keys
    AND NOT list_has_any(keys, ['errorMajor', 'currentPage'])
    AND startup_numbers_convert AND NOT lacks_required AND has_date
GROUP BY ALL
