SELECT source, id, modified FROM {{watched_rows}} JOIN {{current_marks}} USING (source) WHERE modified > mark
