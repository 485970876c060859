WITH loaded AS (SELECT * EXCLUDE (versions) FROM {{stream_load_documents}})
FROM loaded
UNION ALL SELECT *, NULL FROM movies ANTI JOIN loaded USING (id)
