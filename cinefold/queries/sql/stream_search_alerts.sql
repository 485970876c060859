WITH corpus AS (SELECT *, submission_id AS origin FROM {{accepted_submissions}}),
requests AS (FROM search_requests WHERE kind = 'match'),
held AS (WITH texts AS {{field_values}} FROM {{analysed_texts}})
SELECT request_id, origin AS submission_id, id, list_sort(list(DISTINCT term)) AS matched_terms
FROM held JOIN {{request_terms}} q ON q.field = held.field AND q.query_term = held.term
GROUP BY request_id, origin, id
