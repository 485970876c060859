FROM {{build_documents}}
UNION ALL FROM movies ANTI JOIN film_work USING (id)
