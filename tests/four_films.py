"""A four-film test catalog, small enough to compute every expected value by hand."""

from datetime import UTC, datetime, timedelta


def timestamp_at_hour(hour):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


TABLES = {
    "film_work": [
        (
            "f1",
            "Summer Camp",
            "Kids are camping by the lake",
            7.5,
            timestamp_at_hour(0),
        ),
        ("f2", "Lucas's Lamp", None, None, timestamp_at_hour(1)),
        ("f3", "Звёздные войны", "Rock n roll и космос", 8.6, timestamp_at_hour(0)),
        ("f4", "Empty", "A quiet film", 5.0, timestamp_at_hour(1)),
    ],
    "genre": [
        ("g1", "Drama", timestamp_at_hour(0)),
        ("g2", "Sci-Fi", timestamp_at_hour(2)),
        ("g3", "Western", timestamp_at_hour(0)),
    ],
    "person": [
        ("p1", "Greg Camp", timestamp_at_hour(0)),
        ("p2", "Greg Novak", timestamp_at_hour(0)),
        ("p3", "Ada Camp", timestamp_at_hour(0)),
        ("p4", "Ada Camp", timestamp_at_hour(0)),
        ("p5", "Mira Berg", timestamp_at_hour(2)),
        ("p6", "Omar Khan", timestamp_at_hour(3)),
    ],
    "genre_film_work": [
        ("f1", "g1"),
        ("f1", "g1"),
        ("f2", "g1"),
        ("f3", "g1"),
        ("f3", "g2"),
    ],
    "person_film_work": [
        ("f1", "p1", "actor"),
        ("f1", "p1", "actor"),
        ("f1", "p1", "director"),
        ("f1", "p5", "producer"),
        ("f2", "p2", "actor"),
        ("f2", "p3", "actor"),
        ("f2", "p4", "actor"),
        ("f3", "p5", "writer"),
    ],
    "sync_marks": [
        ("film_work", timestamp_at_hour(0)),
        ("genre", timestamp_at_hour(0)),
        ("person", timestamp_at_hour(0)),
    ],
    "stop_words": [
        ("a", "en"),
        ("are", "en"),
        ("by", "en"),
        ("the", "en"),
        ("и", "ru"),
    ],
}
