WITH catalog_rows AS {{watched_rows}}
FROM {{folded_documents}}
