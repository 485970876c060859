SELECT film_id AS id, bool_or(source = 'film_work') AS own_change,
       count(*) FILTER (source = 'genre') AS changed_genres, count(*) FILTER (source = 'person') AS changed_people
FROM {{traced_changes}}
GROUP BY film_id
