SELECT submission_id, '$' AS parent, field AS unknown_key, 1::BIGINT AS occurrences
FROM {{submitted_members}}
WHERE NOT regexp_full_match(field, 'id|title|description|imdb_rating|genres|(directors|actors|writers)(_names)?')
UNION ALL
SELECT submission_id, field, member, count(*)
FROM {{submitted_person_members}}
WHERE member NOT IN ('id', 'name')
GROUP BY ALL
