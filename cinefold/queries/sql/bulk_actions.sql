SELECT id, to_json({'index': {'_index': 'movies', '_id': id}})::VARCHAR AS action_line,
       to_json(m)::VARCHAR AS document_line
FROM movies m
