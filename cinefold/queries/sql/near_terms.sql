-- Needs misspelt(field, query_term) and scored. Indexed terms within the allowed edits, found by trying every edit.
WITH RECURSIVE attempts(field, query_term, term, df, allowed, a, b, edits) AS (
    SELECT field, query_term, term, df,
           CASE WHEN len(query_term) <= 2 THEN 0 WHEN len(query_term) <= 5 THEN 1 ELSE 2 END AS allowed,
           query_term, term, 0
    FROM (SELECT DISTINCT field, query_term FROM misspelt)
    JOIN (SELECT DISTINCT field, term, df FROM scored) USING (field)
    WHERE abs(len(query_term) - len(term)) <= allowed
    UNION
    SELECT field, query_term, term, df, allowed, a[from_a + 1:], b[from_b + 1:], edits + price
    FROM attempts
    JOIN (VALUES (1, 1, 0), (1, 1, 1), (1, 0, 1), (0, 1, 1), (2, 2, 1)) AS moves(from_a, from_b, price)
        ON (price = 0) = (a[1] = b[1])
    WHERE edits + price <= allowed AND from_a <= len(a) AND from_b <= len(b)
        AND (from_a < 2 OR a[1] = b[2] AND a[2] = b[1])
)
SELECT field, query_term, term, df, min(edits) AS edits FROM attempts WHERE a = '' AND b = '' GROUP BY ALL
