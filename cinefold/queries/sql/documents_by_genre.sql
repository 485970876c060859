-- Each stored document once under each of its genres.
SELECT unnest(list_distinct(genres)) AS genre, * FROM movies
