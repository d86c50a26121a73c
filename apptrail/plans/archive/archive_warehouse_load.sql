SELECT kind, day, count(*) AS n_records,
    count(DISTINCT user_id) FILTER (kind != 'rejected') AS n_users,
    min(bucket_path) AS first_bucket, max(bucket_path) AS last_bucket
FROM classified WHERE origin = 'archive file' GROUP BY kind, day
