-- Needs corpus and requests. Every hit of every request.
WITH scores AS (SELECT s.*, len(clauses) AS parts FROM {{part_scores}} s JOIN requests USING (request_id))
SELECT request_id, id, max(score) AS score, list(field ORDER BY field) AS matched_fields
FROM scores WHERE kind IN ('term', 'match', 'multi_match') GROUP BY request_id, id
UNION ALL BY NAME
SELECT request_id, id, sum(score) AS score
FROM (SELECT request_id, id, part, max(score) AS score FROM scores WHERE kind = 'query_string' GROUP BY ALL)
GROUP BY ALL
UNION ALL BY NAME
SELECT request_id, id, avg(score) AS score, count(*) AS matched_people
FROM (
    SELECT request_id, id, child, sum(score) AS score FROM scores WHERE kind IN ('bool', 'nested')
    GROUP BY request_id, id, child, parts HAVING count(*) = parts
)
GROUP BY ALL
UNION ALL BY NAME
SELECT request_id, unnest((SELECT list(id) FROM corpus)) AS id, 1::DOUBLE AS score
FROM requests WHERE kind IN ('match_all', 'terms') OR kind = 'bool' AND coalesce(len(clauses), 0) = 0
