WITH corpus AS (FROM movies), requests AS (FROM search_requests WHERE kind = 'query_string')
SELECT request_id, id, score FROM {{request_hits}}
