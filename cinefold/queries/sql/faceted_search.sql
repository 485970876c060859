SELECT request_id, genre, count(*) AS doc_count, avg(imdb_rating) AS avg_rating
FROM {{match_bm25}} JOIN {{documents_by_genre}} USING (id)
GROUP BY ALL
