WITH corpus AS (FROM movies)
SELECT * EXCLUDE (max_score) FROM {{responses}}
