SELECT * EXCLUDE (source) FROM {{refresh_by_source}} WHERE source = 'genre'
