SELECT id, coalesce([p.name FOR p IN directors], []) AS directors_names,
       coalesce([p.name FOR p IN actors], []) AS actors_names, coalesce([p.name FOR p IN writers], []) AS writers_names
FROM movies
