-- The searchable posts that hold the keyword.
SELECT DISTINCT * FROM search_index WHERE contains(lower(text), 'brasil')
