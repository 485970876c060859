WITH stored AS (FROM movies)
FROM {{edited_documents}}
