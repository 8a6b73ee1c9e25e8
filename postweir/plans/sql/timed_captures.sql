-- The captures with their effective post, and their time texts as UTC times.
WITH resolved AS (
    SELECT *,
           coalesce(
               retweeted_status,
               struct_pack(id_str, full_text, lang, source, created_at, geo, coordinates,
                           contributors, place, retweet_count, favorite_count, is_quote_status,
                           favorited, retweeted, entities, "user")
           ) AS post
    FROM captures
), timed AS (
    SELECT *,
           list_transform(
               [created_at, post.created_at, "user".created_at],
               lambda t: if(
                   regexp_full_match(t, '\w{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'),
                   make_timestamp(epoch_us(try_strptime(t, '%a %b %d %H:%M:%S %z %Y'))),
                   NULL)
           ) AS times
    FROM resolved
)
SELECT *, times[1] AS record_time, times[2] AS post_time, times[3] AS account_time
FROM timed
