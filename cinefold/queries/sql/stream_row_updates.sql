WITH catalog_rows AS {{apply_row_updates}}
FROM {{folded_documents}}
