-- Needs corpus. The largest buckets of every saved facet request.
WITH buckets AS (
    SELECT field, content AS value, count(DISTINCT id) AS doc_count
    FROM {{field_values}}
    WHERE field IN ('id', 'genres', 'title.raw') AND content IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY doc_count DESC, value))::INT AS bucket_no,
       value, doc_count
FROM search_requests JOIN buckets ON field = search_field
WHERE kind = 'terms'
QUALIFY bucket_no <= coalesce(top_n, 10)
