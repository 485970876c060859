SELECT *, id IN (SELECT film_id FROM {{traced_changes}}) AS next_sync_fixes FROM {{document_differences}}
