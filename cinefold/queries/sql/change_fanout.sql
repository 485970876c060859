WITH links AS (
    SELECT 'genre' AS source, genre_id AS id, film_work_id, true AS shown FROM genre_film_work
    UNION ALL SELECT 'person', person_id, film_work_id, role IN ('director', 'actor', 'writer') FROM person_film_work
)
SELECT source, id, count(DISTINCT film_work_id) AS films, count(DISTINCT film_work_id) FILTER (shown) AS visible_in,
       films / (SELECT greatest(count(*), 1) FROM film_work) AS share
FROM {{watched_rows}} LEFT JOIN (FROM links WHERE film_work_id IN (SELECT id FROM film_work)) USING (source, id)
WHERE source <> 'film_work'
GROUP BY source, id
