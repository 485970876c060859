-- Needs corpus and requests. Every hit with its place, and whether that is on the first page.
SELECT request_id, id, score,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id))::INT AS hit_no,
       count(*) OVER (PARTITION BY request_id) AS total,
       kind <> 'terms' AND hit_no <= coalesce(top_n, 10) AS on_page
FROM {{request_hits}} JOIN requests USING (request_id)
