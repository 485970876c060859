"""The five catalog tables and their file and JDBC sources."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cinefold.schemas import CATALOG_TABLES, LINK_TABLES, TABLE_SCHEMAS, WATCHED_TABLES
from cinefold.session import run_concurrently
from cinefold.sources.files import VersionedOutput
from cinefold.sources.store import Table
from cinefold.sources.tables import conform_to_schema

# Replicas of the watched tables, for jobs that apply a change log to them.
REPLICAS = {name: Table(name, TABLE_SCHEMAS[name], ("id",)) for name in WATCHED_TABLES}
# Replicas of the link tables. All rows for a (film, genre) or (film, person) key are replaced together.
LINK_REPLICAS = {
    name: Table(
        name,
        TABLE_SCHEMAS[name],
        tuple(TABLE_SCHEMAS[name].names[:2]),
        sort_by=("film_work_id",),
    )
    for name in LINK_TABLES
}


class Catalog(NamedTuple):
    """The film table, the genre and person dimensions, and their many-to-many link tables."""

    film_work: DataFrame
    genre: DataFrame
    person: DataFrame
    genre_film_work: DataFrame
    person_film_work: DataFrame

    def table(self, name: str) -> DataFrame:
        """Return a table by the name used in watermarks and change feeds."""
        return getattr(self, name)


class CatalogSource(ABC):
    """Reads the current catalog on each call and validates it against the declared schemas."""

    @abstractmethod
    def load(self, spark: SparkSession, name: str) -> DataFrame:
        """Load one raw table from the source."""

    def read_tables(self, spark: SparkSession, *names: str) -> list[DataFrame]:
        """Read the named tables. A missing column or type mismatch raises :class:`SchemaError`."""
        return run_concurrently(
            spark, lambda name: conform_to_schema(self.load(spark, name), name), names
        )

    def read(self, spark: SparkSession) -> Catalog:
        """Read all five catalog tables."""
        return Catalog(*self.read_tables(spark, *CATALOG_TABLES))


@dataclass(frozen=True)
class FileSource(CatalogSource):
    """Reads tables exported to ``<folder>/<table>.<format>`` in a self-describing format: Parquet or ORC.

    If the folder contains catalog snapshots, the latest complete snapshot is read.
    """

    folder: str
    format: str = "parquet"

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.load(f"{self.folder}/{name}.{self.format}", self.format)

    def read_tables(self, spark: SparkSession, *names: str) -> list[DataFrame]:
        if snapshot_path := VersionedOutput(spark, self.folder).current():
            return FileSource(snapshot_path, self.format).read_tables(spark, *names)
        return super().read_tables(spark, *names)


@dataclass(frozen=True)
class JdbcSource(CatalogSource):
    """Reads tables over JDBC, splitting each into ``slices`` partitions with one connection per partition.

    Spark pushes column pruning and predicates such as ``modified > watermark`` down to the database.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "content"
    slices: int = 16

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(
            self.url,
            f"{self.schema}.{name}",
            predicates=build_uuid_partition_predicates(
                TABLE_SCHEMAS[name].names[0], self.slices
            ),
            properties={"fetchsize": "10000", **self.properties},
        )


def build_uuid_partition_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split the UUID space into equal ranges. Every value matches exactly one predicate."""
    if num_partitions < 2:
        return ["1 = 1"]
    bounds = [
        uuid.UUID(int=i * 2**128 // num_partitions) for i in range(1, num_partitions)
    ]
    return [
        f"({column} < '{bounds[0]}' OR {column} IS NULL)",
        *(
            f"{column} >= '{lower}' AND {column} < '{upper}'"
            for lower, upper in pairwise(bounds)
        ),
        f"{column} >= '{bounds[-1]}'",
    ]
