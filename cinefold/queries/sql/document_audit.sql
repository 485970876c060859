WITH texts AS (
    SELECT id, unnest(['title', 'description']) AS field, unnest([title, description]) AS content FROM movies
), text_lists AS (
    SELECT id, unnest(['genres', 'directors_names', 'actors_names', 'writers_names']) AS field,
           unnest([genres, directors_names, actors_names, writers_names]) AS items
    FROM movies
), person_lists AS (
    SELECT id, unnest(['directors', 'actors', 'writers']) AS field, unnest([directors, actors, writers]) AS people,
           unnest([directors_names, actors_names, writers_names]) AS listed
    FROM movies
)
SELECT id, 'imdb_rating' AS field, 'missing' AS problem FROM movies WHERE imdb_rating IS NULL
UNION SELECT id, field, 'missing' FROM texts WHERE coalesce(content, '') = ''
UNION SELECT id, field, 'missing' FROM text_lists WHERE coalesce(list_count(items), 0) = 0
UNION SELECT id, field, 'missing' FROM person_lists WHERE coalesce(list_count(people), 0) = 0
UNION SELECT id, field, 'placeholder' FROM texts WHERE contains(content, 'N/A')
UNION SELECT id, field, 'placeholder' FROM text_lists, unnest(items) AS t(item) WHERE contains(item, 'N/A')
UNION SELECT id, field, 'placeholder' FROM person_lists, unnest(people) AS t(p) WHERE contains(p.name, 'N/A')
UNION SELECT id, field || '_names', 'names_mismatch' FROM person_lists
      WHERE listed IS DISTINCT FROM coalesce([p.name FOR p IN people], [])
