WITH words AS (SELECT token, count(*) AS occurrences FROM {{tokenize_corpus}} GROUP BY token)
SELECT token, term, occurrences FROM words LEFT JOIN {{token_terms}} USING (token)
