WITH requests AS (FROM search_requests WHERE kind = 'match'),
old_pages AS (WITH corpus AS (FROM movies) FROM {{ranked_hits}} WHERE on_page),
new_pages AS (WITH corpus AS {{sync_once}} FROM {{ranked_hits}} WHERE on_page)
SELECT request_id, id, o.hit_no AS old_place, n.hit_no AS new_place,
       CASE
           WHEN old_place IS NULL THEN 'entered'
           WHEN new_place IS NULL THEN 'left'
           WHEN old_place = new_place THEN 'same'
           ELSE 'moved'
       END AS movement
FROM old_pages o FULL JOIN new_pages n USING (request_id, id)
