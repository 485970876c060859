WITH corpus AS (FROM movies), requests AS (FROM search_requests)
SELECT request_id, hit_no, score, total, movies.* FROM {{ranked_hits}} JOIN movies USING (id) WHERE on_page
