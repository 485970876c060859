WITH synced AS (WITH corpus AS {{sync_once}} FROM {{corpus_postings}})
SELECT field, term, id, child, coalesce(o.tf, 0) AS old_tf, coalesce(n.tf, 0) AS new_tf
FROM {{build_search_index}} o FULL JOIN synced n USING (field, term, id, child)
WHERE old_tf <> new_tf
