-- Needs catalog_rows. Each (source, id) with every existing film that it leads to.
SELECT DISTINCT source, id, film_id
FROM (
    SELECT source, id, id AS film_id FROM catalog_rows WHERE source = 'film_work'
    UNION ALL SELECT 'genre', genre_id, film_work_id FROM genre_film_work
    UNION ALL SELECT 'person', person_id, film_work_id FROM person_film_work
)
WHERE film_id IN (SELECT id FROM catalog_rows WHERE source = 'film_work')
