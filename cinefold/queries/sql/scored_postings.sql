-- Needs corpus. Each posting with its BM25 score.
WITH postings AS {{corpus_postings}},
fields AS (SELECT field, count(DISTINCT (id, child)) AS n, sum(tf) / n AS avgdl FROM postings GROUP BY field),
terms AS (SELECT field, term, count(*) AS df FROM postings GROUP BY ALL)
SELECT field, term, id, child, df,
       ln(1 + (n - df + 0.5) / (df + 0.5)) * if(
           regexp_full_match(field, 'title|description|.*names?'), 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)), 1
       ) AS score
FROM postings JOIN fields USING (field) JOIN terms USING (field, term)
