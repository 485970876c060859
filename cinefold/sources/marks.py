"""Watermarks for incremental sync: the latest ``modified`` timestamp already loaded from each watched table."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.schemas import TABLE_SCHEMAS, WATCHED_TABLES
from cinefold.sources.store import Store, Table
from cinefold.sources.tables import create_literal_df

Watermarks = dict[str, datetime]

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START_DATE = datetime(2000, 1, 1, tzinfo=UTC)
WATERMARKS = Table("marks", TABLE_SCHEMAS["sync_marks"], ("source",))


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting a timestamp directly would return local time."""
    return EPOCH + timedelta(microseconds=micros)


def collect_watermarks(df: DataFrame, start_date: datetime = START_DATE) -> Watermarks:
    """Collect the three watermarks from a ``(source, mark)`` table. Missing sources default to ``start_date``.

    Watermarks are collected to the driver so that ``modified > watermark`` is pushed down to the scan with a literal.
    """
    saved_rows = (
        df.filter(F.col("source").isin(*WATCHED_TABLES))
        .select("source", F.unix_micros("mark"))
        .collect()
    )
    defaults = dict.fromkeys(WATCHED_TABLES, start_date)
    return defaults | {source: from_micros(micros) for source, micros in saved_rows}


@dataclass(frozen=True)
class WatermarkStore:
    """Persists watermarks in a store, updating all three in one atomic commit."""

    store: Store
    start_date: datetime = START_DATE

    def load(self) -> Watermarks:
        """Load the saved watermarks, defaulting missing ones to the start date."""
        return collect_watermarks(self.store.read(WATERMARKS), self.start_date)

    def save(self, watermarks: Watermarks) -> None:
        """Overwrite the saved watermarks."""
        rows = [
            {"source": source, "mark": watermark}
            for source, watermark in watermarks.items()
        ]
        self.store.commit(
            WATERMARKS.replace(
                create_literal_df(self.store.spark, rows, WATERMARKS.schema).coalesce(1)
            )
        )
