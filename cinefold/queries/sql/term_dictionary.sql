SELECT field, term, count(*) AS df, count(DISTINCT id) AS documents, sum(tf)::BIGINT AS total_tf,
       ln(1 + (units - df + 0.5) / (df + 0.5)) AS idf
FROM (SELECT *, count(DISTINCT (id, child)) OVER (PARTITION BY field) AS units FROM {{build_search_index}})
GROUP BY field, term, units
