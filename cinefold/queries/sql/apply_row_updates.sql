WITH visible_updates AS (FROM row_updates)
FROM {{merged_rows}}
