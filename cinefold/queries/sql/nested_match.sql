WITH corpus AS (FROM movies), requests AS (FROM search_requests WHERE kind = 'nested')
SELECT request_id, id, score, matched_people FROM {{request_hits}}
