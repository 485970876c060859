WITH corpus AS (FROM movies), requests AS (FROM search_requests)
SELECT request_id, total FROM {{request_summaries}}
