-- The three watched tables as one.
SELECT 'film_work' AS source, id, title, description, rating, NULL::VARCHAR AS name, modified FROM film_work
UNION ALL SELECT 'genre', id, NULL, NULL, NULL, name, modified FROM genre
UNION ALL SELECT 'person', id, NULL, NULL, NULL, full_name, modified FROM person
