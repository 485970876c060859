SELECT * EXCLUDE (status, fields),
       CASE status WHEN 'missing' THEN 'insert' WHEN 'orphan' THEN 'delete' ELSE 'replace' END AS action
FROM {{document_differences}} LEFT JOIN {{build_documents}} USING (id)
