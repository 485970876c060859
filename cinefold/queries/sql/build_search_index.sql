WITH corpus AS (FROM movies)
FROM {{corpus_postings}}
