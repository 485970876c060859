-- Needs misspelt and scored. The fifty nearest terms of each query term.
SELECT field, query_term, term, edits, if(edits = 0, 1, 1 - edits / least(len(query_term), len(term))) AS weight
FROM {{near_terms}}
QUALIFY row_number() OVER (PARTITION BY field, query_term ORDER BY weight DESC, term) <= 50
