-- The submissions that fit the schema, as documents.
WITH faulty AS (
    SELECT submission_id FROM {{validate_documents}}
    UNION SELECT submission_id FROM {{enforce_strict_schema}}
    UNION SELECT submission_id FROM {{submitted_person_members}} WHERE json_kind NOT IN ('VARCHAR', 'NULL')
    UNION SELECT submission_id FROM {{submitted_members}}
          WHERE field = 'imdb_rating' AND json_kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')
             OR NOT list_has_all(
                 ['NULL', if(field IN ('directors', 'actors', 'writers'), 'OBJECT', 'VARCHAR')],
                 json_type(content, '$[*]')
             )
)
SELECT unnest(from_json(doc, '{
           "id": "VARCHAR", "title": "VARCHAR", "description": "VARCHAR", "imdb_rating": "DOUBLE",
           "genres": ["VARCHAR"],
           "directors": [{"id": "VARCHAR", "name": "VARCHAR"}],
           "actors": [{"id": "VARCHAR", "name": "VARCHAR"}],
           "writers": [{"id": "VARCHAR", "name": "VARCHAR"}],
           "directors_names": ["VARCHAR"], "actors_names": ["VARCHAR"], "writers_names": ["VARCHAR"]
       }')),
       submission_id
FROM {{submitted_objects}} ANTI JOIN faulty USING (submission_id)
WHERE (doc ->> 'id') <> ''
