-- The retweets columns of the struct `record` in the enclosing query.
SELECT record.id_str AS post_id, record."user".id_str AS retweet_user_id, record.lang,
       record.favorited AS is_fav, record.source, record.favorite_count AS fav_counts,
       record.retweeted AS is_retweet, record.created_at, record.retweet_count
