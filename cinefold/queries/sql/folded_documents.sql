-- Needs catalog_rows. One document per film, from a flat five-way join.
WITH flat AS (
    SELECT f.id, f.title, f.description, f.rating, g.name AS genre_name, c.role,
           struct_pack(id := p.id, name := p.name) AS member
    FROM (FROM catalog_rows WHERE source = 'film_work') f
    LEFT JOIN genre_film_work l ON l.film_work_id = f.id
    LEFT JOIN (FROM catalog_rows WHERE source = 'genre') g ON g.id = l.genre_id
    LEFT JOIN person_film_work c ON c.film_work_id = f.id
    LEFT JOIN (FROM catalog_rows WHERE source = 'person') p ON p.id = c.person_id
), genre_lists AS (
    SELECT id, list(genre_name ORDER BY genre_name NULLS LAST) AS genres
    FROM (SELECT DISTINCT id, genre_name FROM flat)
    GROUP BY id
), crews AS (
    SELECT id, title, description, rating,
           list(member ORDER BY member.id NULLS FIRST) FILTER (role = 'director') AS directors,
           list(member ORDER BY member.id NULLS FIRST) FILTER (role = 'actor') AS actors,
           list(member ORDER BY member.id NULLS FIRST) FILTER (role = 'writer') AS writers
    FROM (SELECT DISTINCT * EXCLUDE (genre_name) FROM flat)
    GROUP BY id, title, description, rating
)
SELECT id, title, description, rating AS imdb_rating, genres, directors, actors, writers,
       coalesce([p.name FOR p IN directors], []) AS directors_names,
       coalesce([p.name FOR p IN actors], []) AS actors_names,
       coalesce([p.name FOR p IN writers], []) AS writers_names
FROM crews JOIN genre_lists USING (id)
