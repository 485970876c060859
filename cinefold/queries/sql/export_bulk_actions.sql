SELECT *, 'movies' AS index_name, id AS action_id, 11 AS key_count FROM {{build_documents}}
