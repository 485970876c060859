WITH corpus AS (FROM movies), requests AS (FROM search_requests WHERE kind = 'multi_match')
SELECT request_id, id, score, matched_fields FROM {{request_hits}}
