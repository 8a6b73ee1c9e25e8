SELECT flat.*, capture_id FROM captures AS record, LATERAL ${flat_retweet} AS flat
