SELECT f.id, max(g.modified) AS genre_modified, max(p.modified) AS person_modified
FROM film_work f
LEFT JOIN genre_film_work l ON l.film_work_id = f.id
LEFT JOIN genre g ON g.id = l.genre_id
LEFT JOIN person_film_work c ON c.film_work_id = f.id
LEFT JOIN person p ON p.id = c.person_id
GROUP BY f.id
