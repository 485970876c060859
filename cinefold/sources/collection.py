"""Table definitions for the film, person and genre document collections."""

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from cinefold.schemas import DOCUMENT, DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from cinefold.sources.store import Store, Table

DOCUMENTS = Table("documents", DOCUMENT, ("id",))
PERSON_DOCUMENTS = Table(
    "person_documents",
    struct_of(
        id=STRING,
        full_name=STRING,
        roles=ArrayType(STRING),
        films=LONG,
        avg_rating=DOUBLE,
        best_films=ArrayType(struct_of(id=STRING, title=STRING, rating=DOUBLE)),
    ),
    ("id",),
)
GENRE_DOCUMENTS = Table(
    "genre_documents",
    struct_of(
        id=STRING,
        name=STRING,
        films=LONG,
        rated_films=LONG,
        avg_rating=DOUBLE,
        last_film_change=TIMESTAMP,
    ),
    ("id",),
)


def open_collection(
    spark: SparkSession, path: str, starting_from: str | None = None
) -> Store:
    """Open the store at ``path``, creating its document table if absent, either empty or from existing Parquet data."""
    store = Store(spark, path)
    store.create_if_absent(DOCUMENTS, starting_from)
    return store
