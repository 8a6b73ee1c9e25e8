-- The users columns of the struct `account` in the enclosing query.
SELECT account.id_str AS id, account.name, account.lang, account.verified AS is_verified,
       account.location, account.time_zone, account.created_at, account.description,
       account.screen_name, account.geo_enabled, account.friends_count,
       account.profile_link_color AS profile_color, account.followers_count,
       account.favourites_count, account.profile_background_color AS background_color
