-- The top-level members of the submissions.
SELECT submission_id, m.key AS field, m.value AS content, m.type AS json_kind
FROM {{submitted_objects}}, json_each(doc) m
