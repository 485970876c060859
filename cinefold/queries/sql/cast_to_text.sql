SELECT id,
       replace(strftime(make_timestamp(epoch_us(modified)), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')
           AS modified_text,
       modified
FROM film_work
