SELECT flat.*, capture_id FROM ${timed_captures}, LATERAL ${flat_post} AS flat
