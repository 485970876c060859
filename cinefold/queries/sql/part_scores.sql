-- Needs corpus and requests. The score of each part of a request in each field of each unit.
WITH scored AS {{scored_postings}},
wanted AS {{request_terms}},
misspelt AS (FROM wanted WHERE kind = 'multi_match'),
weighted AS (
    SELECT *, query_term AS term, 1::DOUBLE AS weight FROM wanted WHERE kind <> 'multi_match'
    UNION ALL SELECT m.*, term, weight FROM misspelt m JOIN {{term_expansions}} USING (field, query_term)
)
SELECT request_id, kind, part, field, id, child, sum(weight * score) AS score
FROM weighted JOIN scored USING (field, term)
GROUP BY ALL
