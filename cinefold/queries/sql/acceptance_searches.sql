WITH corpus AS {{build_documents}},
requests(request_id, kind, search_field, query_text, search_fields, clauses, top_n) AS (
    VALUES
        ('all', 'match_all', NULL, NULL, NULL, NULL, 1),
        ('placeholder', 'query_string', NULL, 'N//A', NULL, NULL, 1),
        ('fuzzy', 'multi_match', NULL, 'camp', ['actors_names', 'writers_names', 'title', 'description', 'genres'],
         NULL, 1),
        ('actor', 'nested', 'actors', NULL, NULL, [{'search_field': 'actors.name', 'query_text': 'Dorvath Camp'}], 1)
)
SELECT request_id AS check_name, total, hit_ids[1] AS first_id FROM {{request_summaries}}
UNION ALL SELECT 'one_writer', count(*), min(id) FROM corpus WHERE len(writers_names) = 1
UNION ALL SELECT 'no_director', count(*), min(id) FROM corpus WHERE len(directors_names) = 0
UNION ALL SELECT 'genres', least(count(DISTINCT name), 100), NULL FROM (SELECT unnest(genres) AS name FROM corpus)
