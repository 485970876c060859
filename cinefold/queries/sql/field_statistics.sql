SELECT field, count(DISTINCT (id, child)) AS units, count(DISTINCT term) AS distinct_terms,
       sum(tf)::BIGINT AS total_terms, total_terms / units AS avgdl, max(dl) AS max_dl
FROM {{build_search_index}}
GROUP BY field
