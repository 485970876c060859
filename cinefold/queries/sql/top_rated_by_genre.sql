SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY imdb_rating DESC, id))::INT AS hit_no,
       id, title, imdb_rating
FROM {{documents_by_genre}}
WHERE imdb_rating IS NOT NULL
QUALIFY hit_no <= 10
