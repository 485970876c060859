WITH corpus AS (FROM movies), requests AS (FROM search_requests WHERE kind = 'multi_match'),
scored AS {{scored_postings}}, misspelt AS {{request_terms}}
SELECT DISTINCT request_id, field, query_term, term, edits, weight
FROM misspelt JOIN {{term_expansions}} USING (field, query_term)
