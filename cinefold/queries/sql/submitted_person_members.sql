-- The members of every person in the submissions.
SELECT submission_id, field, m.key AS member, m.type AS json_kind
FROM (
    SELECT submission_id, field, unnest(if(json_kind = 'ARRAY', json_extract(content, '$[*]'), [content])) AS element
    FROM {{submitted_members}}
    WHERE field IN ('directors', 'actors', 'writers')
), json_each(element) m
WHERE json_type(element) = 'OBJECT'
