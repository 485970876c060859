"""Replay a write log over a catalog to simulate how a polling sync handles a history of updates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators.updates import get_latest_writes, project_table_rows, upsert
from cinefold.schemas import WATCHED_TABLES
from cinefold.sources.catalog import CatalogSource
from cinefold.sources.scratch import materialize


class ReplaySource(CatalogSource):
    """A catalog source that applies the currently visible writes on top of ``base``. Initially none are visible."""

    def __init__(self, base: CatalogSource, updates: DataFrame):
        self._base, self._updates = base, updates
        self._visible = updates.limit(0)

    def advance_to(self, cutoff: datetime | None) -> None:
        """Make the writes committed before ``cutoff`` visible, or all writes if it is None."""
        committed = (
            self._updates
            if cutoff is None
            else self._updates.filter(F.col("committed_at") < F.lit(cutoff))
        )
        self._visible = materialize(get_latest_writes(committed))

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        (base_df,) = self._base.read_tables(spark, name)
        return (
            upsert(base_df, project_table_rows(self._visible, name))
            if name in WATCHED_TABLES
            else base_df
        )
