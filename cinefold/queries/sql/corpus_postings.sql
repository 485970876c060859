-- Needs corpus. Its inverted index.
WITH texts AS {{field_values}},
counted AS (
    SELECT field, term, id, if(regexp_matches(field, '\.(id|name)'), item, -1) AS child,
           if(bool_or(verbatim), 1, count(*)) AS tf
    FROM {{analysed_texts}}
    GROUP BY field, term, id, child
)
SELECT *, (sum(tf) OVER (PARTITION BY field, id, child))::BIGINT AS dl FROM counted
