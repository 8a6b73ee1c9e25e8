-- The posts columns of the struct `post` in the enclosing query.
SELECT post.id_str AS id, post."user".id_str AS user_id, post.geo, post.full_text AS text,
       coalesce(post.place.full_name, 'None') AS place, post.source, post.coordinates,
       post.contributors, post.retweet_count, post.favorite_count AS fav_count,
       post.is_quote_status AS is_quote,
       coalesce(list_aggregate([u.url FOR u IN post.entities.urls], 'string_agg', ', '), 'None') AS urls
