SELECT genre, count(*) FILTER (at_start) AS start_count, count(*) FILTER (NOT at_start) AS doc_count
FROM (
    SELECT unnest(list_distinct(genres)) AS genre, true AS at_start FROM movies
    UNION ALL SELECT unnest(list_distinct(genres)), false FROM {{load_raw_documents}}
)
GROUP BY genre
