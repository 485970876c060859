-- The mark of each watched table, or the start date where none is saved.
SELECT source, coalesce(mark, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark
FROM (VALUES ('film_work'), ('genre'), ('person')) AS watched(source)
LEFT JOIN sync_marks USING (source)
