-- Needs corpus and requests. One row per request, with or without hits.
SELECT request_id, kind, count(id) AS total, max(score) AS max_score,
       coalesce(list(id ORDER BY hit_no) FILTER (on_page), []) AS hit_ids
FROM requests LEFT JOIN {{ranked_hits}} USING (request_id)
GROUP BY request_id, kind
