SELECT *, row_number() OVER (PARTITION BY source ORDER BY modified, id) AS change_no FROM {{changed_since}}
