SELECT film_id AS id, max(modified) FILTER (source = 'film_work') AS film_work,
       max(modified) FILTER (source = 'genre') AS genre, max(modified) FILTER (source = 'person') AS person
FROM {{traced_changes}}
GROUP BY film_id
