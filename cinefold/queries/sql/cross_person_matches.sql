WITH corpus AS (FROM movies), requests AS (FROM search_requests WHERE kind = 'nested' AND len(clauses) >= 2),
met AS (SELECT *, count(*) OVER (PARTITION BY request_id, id, child) AS by_this_person FROM {{part_scores}})
SELECT request_id, id, max(by_this_person) = len(clauses) AS same_person, count(DISTINCT child) AS people_involved
FROM met JOIN requests USING (request_id)
GROUP BY request_id, id, clauses
HAVING count(DISTINCT part) = len(clauses)
