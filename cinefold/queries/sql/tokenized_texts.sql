-- Needs texts(field, content, ...). Adds the tokens, which are null in a keyword field.
-- DuckDB lower-cases letter by letter, so the two context rules of Unicode come first.
SELECT *,
       CASE WHEN regexp_full_match(field, 'title|description|.*names?') THEN regexp_extract_all(
           lower(regexp_replace(replace(content, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
           '[\pL\pN_]+(?:[''’.][\pL\pN_]+)*'
       ) END AS tokens
FROM texts
WHERE content IS NOT NULL
