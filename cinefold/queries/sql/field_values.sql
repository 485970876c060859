-- Needs corpus. Every value of the fourteen search fields, with its position in its array or -1.
-- A corpus that holds several versions of a document tells them apart by a column named origin.
WITH lists AS (
    SELECT id,
           unnest(['id', 'title', 'title.raw', 'description', 'genres',
                   'directors_names', 'actors_names', 'writers_names',
                   'directors.id', 'actors.id', 'writers.id',
                   'directors.name', 'actors.name', 'writers.name']) AS field,
           unnest([[id], [title], [title], [description], genres,
                   directors_names, actors_names, writers_names,
                   [p.id FOR p IN directors], [p.id FOR p IN actors], [p.id FOR p IN writers],
                   [p.name FOR p IN directors], [p.name FOR p IN actors], [p.name FOR p IN writers]]) AS items,
           origin
    FROM (FROM corpus UNION ALL BY NAME SELECT NULL::BIGINT AS origin WHERE false)
)
SELECT origin, id, field, if(field IN ('title', 'description'), -1, generate_subscripts(items, 1) - 1)::INT AS item,
       unnest(items) AS content
FROM lists
