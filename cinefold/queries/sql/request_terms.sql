-- Needs requests. The terms that each part of a request looks for in each field, repeats included.
WITH top_level AS (
    SELECT unnest(['id', 'genres', 'title.raw', 'title', 'description',
                   'directors_names', 'actors_names', 'writers_names']) AS field
), parts AS (
    SELECT request_id, kind, search_field, generate_subscripts(clauses, 1) AS part, unnest(clauses) AS c FROM requests
), free_words AS (
    SELECT request_id, kind, generate_subscripts(words, 1) AS part, unnest(words) AS word
    FROM (SELECT *, regexp_extract_all(query_text, '[^ /]+') AS words FROM requests WHERE kind = 'query_string')
), texts AS (
    SELECT request_id, kind, 1 AS part, field, query_text AS content
    FROM requests JOIN top_level ON field = search_field
    WHERE kind = 'match' OR kind = 'term' AND field IN ('id', 'genres', 'title.raw')
    UNION ALL
    SELECT request_id, kind, 1, field, query_text
    FROM requests JOIN top_level ON list_contains(search_fields, field)
    WHERE kind = 'multi_match'
    UNION ALL
    SELECT request_id, kind, part, unnest((SELECT list(field) FROM top_level)), word FROM free_words
    UNION ALL
    SELECT request_id, kind, part, c.search_field, c.query_text
    FROM parts
    WHERE kind = 'bool' AND c.search_field IN (FROM top_level)
       OR kind = 'nested' AND c.search_field IN (search_field || '.id', search_field || '.name')
)
SELECT request_id, kind, part, field, term AS query_term FROM {{analysed_texts}}
