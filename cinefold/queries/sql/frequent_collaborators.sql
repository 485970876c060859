WITH credits AS (SELECT DISTINCT * FROM person_film_work WHERE person_id IN (SELECT id FROM person))
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(*) AS films, avg(rating) AS avg_rating
FROM credits d JOIN credits a USING (film_work_id) JOIN film_work f ON f.id = film_work_id
WHERE d.role = 'director' AND a.role = 'actor' AND d.person_id <> a.person_id
GROUP BY ALL
HAVING count(*) >= 2
