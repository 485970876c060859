WITH submitted AS (SELECT * EXCLUDE (submission_id, versions) FROM {{stream_load_documents}}),
stored AS (FROM submitted UNION ALL SELECT * EXCLUDE (action) FROM {{sync_once}} ANTI JOIN submitted USING (id))
SELECT 1 AS stage, * EXCLUDE (kind) FROM (WITH corpus AS (FROM stored) FROM {{responses}})
UNION ALL SELECT 2, * EXCLUDE (kind)
FROM (WITH corpus AS (SELECT * EXCLUDE (refreshed) FROM {{edited_documents}}) FROM {{responses}})
