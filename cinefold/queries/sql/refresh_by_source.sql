-- The documents that each table's changes refresh, with the latest of those changes.
SELECT d.*, source, change_ts
FROM {{build_documents}} d
JOIN (SELECT source, film_id, max(modified) AS change_ts FROM {{traced_changes}} GROUP BY ALL) ON film_id = d.id
