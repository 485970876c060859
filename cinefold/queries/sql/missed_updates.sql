WITH writes AS (
    SELECT DISTINCT update_id, source, id, modified, floor(epoch(committed_at))::BIGINT AS poll FROM row_updates
), judged AS (
    SELECT w.*, greatest(m.mark, max(modified) OVER earlier_polls) AS mark
    FROM writes w JOIN {{current_marks}} m USING (source)
    WINDOW earlier_polls AS (PARTITION BY source ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT update_id, source, id, modified, mark,
       EXISTS (
           FROM judged o WHERE o.source = j.source AND o.id = j.id AND o.poll >= j.poll AND o.modified > o.mark
       ) AS recovered
FROM judged j
WHERE modified IS NULL OR modified <= mark
