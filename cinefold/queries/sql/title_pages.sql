SELECT id, title, row_number() OVER (ORDER BY title NULLS LAST, id) AS place, (place + 9) // 10 AS page_no FROM movies
