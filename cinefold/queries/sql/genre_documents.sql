SELECT g.id, g.name, count(f.id) AS films, count(rating) AS rated_films, avg(rating) AS avg_rating,
       max(f.modified) AS last_film_change
FROM genre g
LEFT JOIN (SELECT DISTINCT * FROM genre_film_work) ON genre_id = g.id
LEFT JOIN film_work f ON f.id = film_work_id
GROUP BY g.id, g.name
