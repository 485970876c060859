WITH corpus AS (FROM movies), texts AS {{field_values}}
SELECT id, field, item, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
FROM {{tokenized_texts}}
