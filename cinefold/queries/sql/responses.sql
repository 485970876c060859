-- Needs corpus. The response to every saved request.
WITH requests AS (FROM search_requests),
facets AS (
    SELECT request_id, list(struct_pack(value, doc_count) ORDER BY bucket_no) AS buckets
    FROM {{facet_buckets}}
    GROUP BY request_id
)
SELECT request_id, kind, total, max_score, hit_ids, coalesce(buckets, []) AS buckets
FROM {{request_summaries}} LEFT JOIN facets USING (request_id)
