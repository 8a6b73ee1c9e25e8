SELECT flat.* REPLACE (post.place AS place), '2022-07-15_03-00-00' AS request_datetime
FROM ${timed_captures}, LATERAL ${flat_post} AS flat
