WITH work AS (
    SELECT person_id, f.id AS film_id, title, rating, list(role) AS film_roles
    FROM person_film_work JOIN film_work f ON f.id = film_work_id
    WHERE role IN ('director', 'actor', 'writer')
    GROUP BY ALL
), careers AS (
    SELECT person_id AS id, list_sort(list_distinct(flatten(list(film_roles)))) AS roles, count(*) AS films,
           avg(rating) AS avg_rating,
           list(struct_pack(id := film_id, title, rating) ORDER BY rating DESC NULLS LAST, film_id)[:10] AS best_films
    FROM work
    GROUP BY person_id
)
SELECT id, full_name, coalesce(roles, []) AS roles, coalesce(films, 0) AS films, avg_rating,
       coalesce(best_films, []) AS best_films
FROM person LEFT JOIN careers USING (id)
