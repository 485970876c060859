-- Each distinct notice with every existing film that it names.
WITH catalog_rows AS (SELECT 'film_work' AS source, id FROM film_work)
FROM (SELECT DISTINCT * FROM change_notices) JOIN {{film_routes}} USING (source, id)
