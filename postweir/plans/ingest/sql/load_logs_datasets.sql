SELECT unnest(['posts', 'users', 'retweets']) AS dataset, capture_date,
       unnest([records, 2 * records, records]) AS row_count
FROM (SELECT capture_date, count(*) AS records FROM ${loaded_log_lines} GROUP BY capture_date)
