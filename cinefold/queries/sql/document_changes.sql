WITH catalog_rows AS {{apply_row_updates}},
earlier AS (SELECT id, to_json(d) AS was FROM {{build_documents}} d),
later AS (SELECT id, to_json(d) AS now FROM {{folded_documents}} d),
compared AS (
    SELECT id, was, list_sort([k FOR k IN json_keys(now) IF json_extract(was, k) <> json_extract(now, k)]) AS fields
    FROM later LEFT JOIN earlier USING (id)
    WHERE id IN (SELECT film_id FROM row_updates JOIN {{film_routes}} USING (source, id))
)
SELECT id, CASE WHEN was IS NULL THEN 'created' WHEN fields = [] THEN 'unchanged' ELSE 'changed' END AS outcome, fields
FROM compared
