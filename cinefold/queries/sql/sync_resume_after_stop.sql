SELECT * EXCLUDE (action) FROM {{sync_once}}
