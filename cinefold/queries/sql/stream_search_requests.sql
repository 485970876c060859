WITH corpus AS (FROM movies), requests AS (FROM search_requests WHERE kind <> 'terms')
SELECT request_id, total, max_score, hit_ids FROM {{request_summaries}}
