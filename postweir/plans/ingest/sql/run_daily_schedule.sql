SELECT unnest(['posts', 'users', 'users', 'retweets']) AS dataset,
       unnest([nullif(v, '') FOR v IN [post.id_str, post."user".id_str, record."user".id_str, record.id_str]]) AS id,
       unnest([nullif(v, '') FOR v IN [post.full_text, post."user".description,
                                       record."user".description, record.created_at]]) AS label,
       unnest([post.retweet_count, post."user".followers_count,
               record."user".followers_count, record.favorite_count]) AS amount,
       strftime(capture_date, '%Y-%m-%d_00-00-00') AS request_datetime,
       strftime(capture_date, '%Y_%m_%d-00_00_00') AS ingested_at
FROM ${loaded_log_lines}
