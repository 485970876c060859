SELECT f.id, genre_id, g.name
FROM film_work f LEFT JOIN genre_film_work ON film_work_id = f.id LEFT JOIN genre g ON g.id = genre_id
