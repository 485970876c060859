SELECT source, mark AS old_mark, coalesce(max(modified), mark) AS new_mark,
       replace(strftime(make_timestamp(epoch_us(new_mark)), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS mark_text,
       count(DISTINCT film_id) AS films
FROM {{current_marks}} LEFT JOIN {{traced_changes}} USING (source)
GROUP BY source, mark
