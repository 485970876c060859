-- Needs texts(field, content, ...). One row per occurrence of a term.
WITH tokenized AS {{tokenized_texts}},
occurrences AS (SELECT * EXCLUDE (content, tokens), unnest(tokens) AS token FROM tokenized),
words AS (SELECT DISTINCT token FROM occurrences)
SELECT * EXCLUDE (token), false AS verbatim FROM occurrences JOIN {{token_terms}} USING (token)
UNION ALL SELECT * EXCLUDE (content, tokens), content, true FROM tokenized WHERE tokens IS NULL
