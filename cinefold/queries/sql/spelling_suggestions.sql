WITH corpus AS (FROM movies),
requests AS (FROM search_requests WHERE kind = 'match' AND search_field NOT IN ('id', 'genres', 'title.raw')),
scored AS {{scored_postings}},
misspelt AS (FROM {{request_terms}} q ANTI JOIN scored s ON s.field = q.field AND s.term = q.query_term)
SELECT request_id, query_term, term AS suggestion, edits, df AS doc_count
FROM misspelt LEFT JOIN {{near_terms}} USING (field, query_term)
QUALIFY row_number() OVER (PARTITION BY request_id, query_term ORDER BY edits, df DESC, term) = 1
