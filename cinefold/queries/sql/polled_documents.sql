-- Needs visible_updates and marks. The documents of one cycle, once for each change that reaches them.
WITH catalog_rows AS {{merged_rows}}
SELECT d.*, source, modified
FROM catalog_rows JOIN marks USING (source) JOIN {{film_routes}} USING (source, id)
JOIN {{folded_documents}} d ON d.id = film_id
WHERE modified > mark
