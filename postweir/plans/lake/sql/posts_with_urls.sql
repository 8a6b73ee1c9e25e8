SELECT id, user_id, text, urls, len(string_split(urls, ', '))::INT AS url_count, request_datetime
FROM lake_posts
WHERE NOT contains(urls, 'None')
