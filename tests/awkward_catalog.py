"""Generate small random tables from edge-case values that the schemas allow.

All names, texts and malformed JSON here are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from cinefold.schemas import NAME_LISTS, PERSON_LISTS, SEARCH_FIELDS

WATERMARK = datetime(2025, 6, 1, 8, 15, 42, 120500, tzinfo=UTC)
FEED_START = datetime(2025, 7, 1, tzinfo=UTC)

WORDS = (
    "camp Camping cmap lamp camps the The a it's keeper's keeper’s N/A 3.14 sci-fi stories story mountain mountian "
    "moutnian Drama drama войны война Звёздные и был былs İstanbul ΟΔΟΣ café café 🎬 𝒜𝒷c x_1 ox"
).split()
NAMES = [
    "Dorvath Camp",
    "Dorvath Berg",
    "Ada Camp",
    "Ada Camp",
    "ADA CAMP ",
    "Иван Войнов",
    "N/A",
    "The",
    "",
    None,
]
GENRE_NAMES = [
    "Drama",
    "Drama",
    "drama",
    "Sci-Fi",
    "Comedy ",
    "N/A",
    "",
    "～",
    "🎬",
    None,
]
ROLES = [
    "actor",
    "actor",
    "actor",
    "director",
    "director",
    "writer",
    "producer",
    "Actor",
    "writer ",
    None,
]
SOURCES = ["film_work", "film_work", "person", "person", "genre", "Film_Work"]
REQUEST_KINDS = [
    "match_all",
    "terms",
    "unknown",
    *2 * ["term", "match", "query_string", "multi_match", "bool", "nested"],
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"f1"',
    '[{"id": "f1"}]',
    '{"id": "f1"',
    '{"id": "f1"} x',
    '{"id": "f1"}{}',
]
EDGE_CASE_FIELDS = [
    *(("id", value) for value in ("", None, 7)),
    *(
        ("imdb_rating", value)
        for value in ("7.5", " -1e1 ", ".5", "5.", "", "7,5", "NaN", "1\n", "٣")
    ),
    *(("imdb_rating", value) for value in (6, 1e-7, True, [1], {})),
    *(("title", value) for value in (42, ["x"], False)),
    *(
        ("genres", value)
        for value in ("Drama", '["Drama"]', [1], ["Drama", 1], [["Drama"]], {})
    ),
    *(
        ("actors", value)
        for value in (
            ["Ada"],
            [{"id": 1}],
            [{}],
            [None],
            [[{"age": 1}]],
            {"id": "p1", "age": 3},
        )
    ),
    ("actors", [{"id": "p1", "name": "Ada"}, {"ID": "p2", "name": "Ada"}]),
    ("writers", [{"id": "p1", "age": None}, {"age": 3, "name": {"deep": 1}}]),
    ("Title", None),
    ("year", 1999),
    ("", 1),
]
# Rows per table. Link tables and feeds also reference a few nonexistent IDs beyond these ranges.
ROW_COUNTS = {"film_work": 40, "genre": 12, "person": 25}


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def several(self, factory, max_items):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_items))]
        )

    def text(self, max_words=6):
        separator = self.choice([" ", " ", " ", ", ", '\n{"index":', "/", "\\\r"])
        return self.maybe(
            separator.join(self.choices(WORDS, k=self.randint(0, max_words)))
        )

    def id(self, source):
        return f"{source[0].lower()}{self.randrange(ROW_COUNTS[source.lower()] + 3)}"

    def rating(self):
        return self.maybe(self.choice([0.0, 5.0, 7.5, 8.6, 10.0]))

    def modified(self):
        near_watermark = [
            WATERMARK + timedelta(microseconds=offset)
            for offset in (-1, -1, -1, 0, 0, 1)
        ]
        return self.maybe(
            self.choice(
                [*near_watermark, datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)]
            )
        )

    def feed_time(self):
        offset = timedelta(
            days=self.randint(0, 2),
            minutes=5 * self.randint(0, 3),
            microseconds=self.randint(-1, 1),
        )
        return FEED_START + offset

    def person(self):
        return {"id": self.maybe(self.id("person")), "name": self.choice(NAMES)}

    def document(self, film_id):
        return {
            "id": film_id,
            "title": self.text(2),
            "description": self.text(),
            "imdb_rating": self.rating(),
            "genres": self.several(lambda: self.choice(GENRE_NAMES), 3),
            **{field: self.several(self.person, 3) for field in PERSON_LISTS},
            **{
                field: self.several(lambda: self.choice(NAMES), 2)
                for field in NAME_LISTS.values()
            },
        }

    def body(self, *overrides):
        fields = {
            key: value
            for key, value in self.document(self.id("film_work")).items()
            if self.random() < 0.95
        }
        return json.dumps(
            fields | dict(overrides),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )

    def request(self, request_id):
        kind = self.choice(REQUEST_KINDS)
        nested_path = self.choice(PERSON_LISTS)
        fields = [
            *SEARCH_FIELDS,
            "title",
            "description",
            "description",
            "genres",
            "tagline",
        ]
        if kind == "nested":
            fields = [
                *5 * [f"{nested_path}.name"],
                f"{nested_path}.id",
                "actors.name",
                "title",
            ]
        elif kind in ("term", "terms"):
            fields = ["id", "genres", "genres", "title.raw", "title", "actors.id"]

        def generate_query_text():
            if kind == "nested":
                return self.choice(
                    [*NAMES, "Camp", "Camp Berg", "Ada", "Dorvath", "p1"]
                )
            return self.choice(
                [
                    self.text(3),
                    self.text(1),
                    self.choice(NAMES),
                    self.choice(GENRE_NAMES),
                    "f12",
                ]
            )

        return {
            "request_id": request_id,
            "kind": kind,
            "search_field": self.maybe(
                nested_path if kind == "nested" else self.choice(fields)
            ),
            "query_text": generate_query_text(),
            "search_fields": self.several(lambda: self.choice(fields), 6),
            "clauses": self.several(
                lambda: {
                    "search_field": self.choice(fields),
                    "query_text": generate_query_text(),
                },
                2,
            ),
            "top_n": self.choice([None, None, -1, 0, 1, 3, 100]),
        }

    def edit(self, edit_id):
        source = self.choice(
            [*SOURCES, *6 * ["genre_film_work", "person_film_work"], "person_film_work"]
        )
        entity_table, _, link_suffix = source.partition("_film_")
        row_id = (
            self.choice([self.id("film_work"), "f1", "f13"])
            if link_suffix
            else self.id(source)
        )
        target_id = self.choice(
            [self.id(entity_table), f"{entity_table[0]}1", f"{entity_table[0]}2"]
        )
        action = self.choice([*3 * ["insert", "delete"], "Delete"])
        return (
            edit_id,
            action,
            source,
            row_id,
            self.maybe(target_id),
            self.choice([*ROLES, ""]),
            self.feed_time(),
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_tables(seed):
    rng = _RandomDataGenerator(seed)
    film_ids = [f"f{i}" for i in range(ROW_COUNTS["film_work"])]
    credits = [
        (rng.id("film_work"), rng.id("person"), rng.choice(ROLES)) for _ in range(90)
    ]
    recurring_credits = [
        ("p1", "director"),
        ("p1", "actor"),
        ("p2", "director"),
        *((f"p{i}", "actor") for i in range(2, 8)),
    ]
    sequel_credits = [
        (film_id, *credit)
        for film_id in film_ids[:8]
        for credit in rng.sample(recurring_credits, 7)
    ]
    bodies = [
        *MALFORMED_BODIES,
        *map(rng.body, EDGE_CASE_FIELDS),
        *(rng.body() for _ in range(60)),
    ]
    updates = [
        (
            update_id,
            source,
            rng.id(source),
            rng.text(2),
            rng.text(),
            rng.rating(),
            rng.choice(NAMES),
        )
        + (rng.choice([rng.modified(), rng.feed_time()]), rng.feed_time())
        for update_id, source in enumerate(rng.choices(SOURCES, k=50))
    ]
    notices = [
        (
            notice_id,
            source,
            rng.id(source)[:2],
            rng.choice([rng.modified(), *3 * [rng.feed_time()]]),
            rng.feed_time(),
        )
        for notice_id, source in enumerate(rng.choices(SOURCES, k=60))
    ]
    return {
        "film_work": [
            (film_id, rng.text(2), rng.text(), rng.rating(), rng.modified())
            for film_id in film_ids
        ],
        "genre": [
            (f"g{i}", rng.choice(GENRE_NAMES), rng.modified())
            for i in range(ROW_COUNTS["genre"])
        ],
        "person": [
            (f"p{i}", rng.choice(NAMES), rng.modified())
            for i in range(ROW_COUNTS["person"])
        ],
        "genre_film_work": rng.with_repeats(
            [(rng.id("film_work"), rng.id("genre")) for _ in range(60)]
        ),
        "person_film_work": rng.with_repeats(credits + sequel_credits),
        "movies": [
            rng.document(f"f{i}") for i in range(12, ROW_COUNTS["film_work"] + 3)
        ],
        "sync_marks": [
            (source, WATERMARK)
            for source in rng.sample(["film_work", "genre", "person", "other"], 3)
        ],
        "change_notices": rng.with_repeats(notices),
        "row_updates": rng.with_repeats(updates),
        "raw_documents": rng.with_repeats(
            [
                (i, i // 3, body)
                for i, body in enumerate(rng.sample(bodies, len(bodies)))
            ]
        ),
        "search_requests": [rng.request(request_id) for request_id in range(600)],
        "stop_words": [
            ("a", "en"),
            ("it", "en"),
            ("the", "en"),
            ("и", "ru"),
            ("был", "ru"),
        ],
        "catalog_edits": rng.with_repeats([rng.edit(edit_id) for edit_id in range(70)]),
    }
