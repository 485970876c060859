SELECT id, 1::DOUBLE AS score FROM movies
