SELECT id, field, item, coalesce(list(token ORDER BY token_no) FILTER (word IS NULL), []) AS kept,
       count(word) AS removed
FROM {{tokenize_corpus}} LEFT JOIN stop_words ON word = token
GROUP BY id, field, item
