"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

What is written here survives the loss of any executor, and is removed when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cinefold.sources.files import OwnedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinefold-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = OwnedFolder(spark, parent, "cinefold")
    folder.discard_at_exit()
    return folder.path


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new scratch folder that the caller can delete early."""
    return OwnedFolder(
        spark,
        _scope.get() or _get_application_folder(spark, get_checkpoint_folder(spark)),
        prefix,
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the application or the enclosing :func:`scratch_scope` exits."""
    return create_scratch_folder(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on exit, so that it does not accumulate in long-running jobs."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


class ScratchTable:
    """A materialized DataFrame (see :func:`materialize`) that an iterative job can delete once no longer needed."""

    def __init__(self, df: DataFrame, session: SparkSession | None = None):
        spark = session or df.sparkSession
        self._folder = create_scratch_folder(spark, "rows")
        self.path = self._folder.path
        df.write.parquet(self.path, compression="zstd")
        self.rows = spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the table. ``rows`` must not be read afterwards."""
        self._folder.discard()


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``session`` if given.

    This truncates the lineage and prevents recomputation from changing the values. It also helps downstream joins:
    Spark gets accurate size statistics for choosing between a broadcast and a shuffle join, and can split skewed
    partitions, which it cannot do when the other side of the join comes directly from an aggregate.
    """
    return ScratchTable(df, session).rows


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Return the result of :func:`materialize`, or ``None`` if it is empty."""
    materialized_df = materialize(df)
    return None if materialized_df.isEmpty() else materialized_df
