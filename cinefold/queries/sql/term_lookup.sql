WITH corpus AS (FROM movies), requests AS (FROM search_requests WHERE kind = 'term')
SELECT request_id, movies.*, score FROM {{request_hits}} JOIN movies USING (id)
