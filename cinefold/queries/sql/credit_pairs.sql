-- Distinct pairs of an existing film and an existing person.
SELECT DISTINCT film_work_id AS film_id, person_id
FROM person_film_work
WHERE film_work_id IN (SELECT id FROM film_work) AND person_id IN (SELECT id FROM person)
