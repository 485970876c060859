"""Schemas for all tables and the film document, and definitions of the document's searchable fields."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def struct_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a struct of nullable ``columns``, appended to the fields of ``base`` if given."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Maps each supported credit role to its document column. Other roles are ignored.
ROLE_LISTS = {"director": "directors", "actor": "actors", "writer": "writers"}
PERSON_LISTS = tuple(ROLE_LISTS.values())
NAME_LISTS = {people_col: f"{people_col}_names" for people_col in PERSON_LISTS}

PERSON = struct_of(id=STRING, name=STRING)
DOCUMENT = struct_of(
    id=STRING,
    title=STRING,
    description=STRING,
    imdb_rating=DOUBLE,
    genres=ArrayType(STRING),
    **dict.fromkeys(PERSON_LISTS, ArrayType(PERSON)),
    **dict.fromkeys(NAME_LISTS.values(), ArrayType(STRING)),
)
DOCUMENT_COLUMNS = tuple(DOCUMENT.names)
CONTENT_COLUMNS = tuple(name for name in DOCUMENT_COLUMNS if name != "id")

# Tables whose ``modified`` column drives change detection. Feeds and watermarks refer to them by these names.
WATCHED_TABLES = ("film_work", "genre", "person")
LINK_TABLES = ("genre_film_work", "person_film_work")
CATALOG_TABLES = (*WATCHED_TABLES, *LINK_TABLES)

TABLE_SCHEMAS = {
    "film_work": struct_of(
        id=STRING, title=STRING, description=STRING, rating=DOUBLE, modified=TIMESTAMP
    ),
    "genre": struct_of(id=STRING, name=STRING, modified=TIMESTAMP),
    "person": struct_of(id=STRING, full_name=STRING, modified=TIMESTAMP),
    "genre_film_work": struct_of(film_work_id=STRING, genre_id=STRING),
    "person_film_work": struct_of(film_work_id=STRING, person_id=STRING, role=STRING),
    "movies": DOCUMENT,
    "sync_marks": struct_of(source=STRING, mark=TIMESTAMP),
    "change_notices": struct_of(
        notice_id=LONG,
        source=STRING,
        id=STRING,
        modified=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "row_updates": struct_of(
        update_id=LONG,
        source=STRING,
        id=STRING,
        title=STRING,
        description=STRING,
        rating=DOUBLE,
        name=STRING,
        modified=TIMESTAMP,
        committed_at=TIMESTAMP,
    ),
    "catalog_edits": struct_of(
        edit_id=LONG,
        action=STRING,
        source=STRING,
        id=STRING,
        target_id=STRING,
        role=STRING,
        committed_at=TIMESTAMP,
    ),
    "raw_documents": struct_of(submission_id=LONG, batch_id=LONG, body=STRING),
    "search_requests": struct_of(
        request_id=LONG,
        kind=STRING,
        search_field=STRING,
        query_text=STRING,
        search_fields=ArrayType(STRING),
        clauses=ArrayType(struct_of(search_field=STRING, query_text=STRING)),
        top_n=INT,
    ),
    "stop_words": struct_of(word=STRING, lang=STRING),
}

# The non-null columns of each feed.
REQUIRED_COLUMNS = {
    "change_notices": ("notice_id", "source", "id", "received_at"),
    "row_updates": ("update_id", "source", "id", "committed_at"),
    "catalog_edits": ("edit_id", "action", "source", "id", "committed_at"),
    "raw_documents": ("submission_id", "batch_id"),
    "search_requests": ("request_id", "kind"),
}


@dataclass(frozen=True)
class SearchField:
    """The mapping from a document column to a searchable field.

    An analysed field is tokenized and stemmed; other fields are keywords and require an exact match.
    A field with a ``member`` is nested: each person in ``column`` is matched independently.
    """

    column: str
    analysed: bool
    member: str | None = None


SEARCH_FIELDS = {
    "id": SearchField("id", analysed=False),
    "genres": SearchField("genres", analysed=False),
    "title": SearchField("title", analysed=True),
    "title.raw": SearchField("title", analysed=False),
    "description": SearchField("description", analysed=True),
    **{
        names_col: SearchField(names_col, analysed=True)
        for names_col in NAME_LISTS.values()
    },
    **{
        f"{people_col}.id": SearchField(people_col, analysed=False, member="id")
        for people_col in PERSON_LISTS
    },
    **{
        f"{people_col}.name": SearchField(people_col, analysed=True, member="name")
        for people_col in PERSON_LISTS
    },
}
TEXT_FIELDS = tuple(name for name, field in SEARCH_FIELDS.items() if field.analysed)
NESTED_FIELDS = tuple(name for name, field in SEARCH_FIELDS.items() if field.member)
TOP_LEVEL_FIELDS = tuple(name for name in SEARCH_FIELDS if name not in NESTED_FIELDS)
TOP_LEVEL_KEYWORDS = tuple(name for name in TOP_LEVEL_FIELDS if name not in TEXT_FIELDS)
