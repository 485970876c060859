-- Ids whose stored and wanted documents differ, ignoring the order within arrays.
SELECT id, CASE WHEN s.id IS NULL THEN 'missing' WHEN w.id IS NULL THEN 'orphan' ELSE 'stale' END AS status,
       [f FOR f IN [
           if(list_sort(s.actors) IS DISTINCT FROM list_sort(w.actors), 'actors', NULL),
           if(list_sort(s.actors_names) IS DISTINCT FROM list_sort(w.actors_names), 'actors_names', NULL),
           if(s.description IS DISTINCT FROM w.description, 'description', NULL),
           if(list_sort(s.directors) IS DISTINCT FROM list_sort(w.directors), 'directors', NULL),
           if(list_sort(s.directors_names) IS DISTINCT FROM list_sort(w.directors_names), 'directors_names', NULL),
           if(list_sort(s.genres) IS DISTINCT FROM list_sort(w.genres), 'genres', NULL),
           if(s.imdb_rating IS DISTINCT FROM w.imdb_rating, 'imdb_rating', NULL),
           if(s.title IS DISTINCT FROM w.title, 'title', NULL),
           if(list_sort(s.writers) IS DISTINCT FROM list_sort(w.writers), 'writers', NULL),
           if(list_sort(s.writers_names) IS DISTINCT FROM list_sort(w.writers_names), 'writers_names', NULL)
       ] IF f IS NOT NULL AND s.id = w.id] AS fields
FROM movies s FULL JOIN {{build_documents}} w USING (id)
WHERE status <> 'stale' OR fields <> []
