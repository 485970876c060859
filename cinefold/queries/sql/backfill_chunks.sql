SELECT id, chunk_no, count(*) OVER chunk AS chunk_size, max(modified) OVER chunk AS chunk_mark
FROM (
    SELECT id, modified, (rank() OVER (ORDER BY modified) - 1) // 500 AS chunk_no
    FROM film_work WHERE modified > TIMESTAMPTZ '2000-01-01 00:00:00+00'
)
WINDOW chunk AS (PARTITION BY chunk_no)
