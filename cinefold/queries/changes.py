"""Queries for catalog changes and their impact on the incremental sync."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.timestamps import format_watermark
from cinefold.operators import changes, summaries, updates
from cinefold.queries.workspace import (
    load_catalog_and_changes,
    create_scratch_store,
    read_watermarks,
    read_watched_tables,
)
from cinefold.sources.catalog import REPLICAS, FileSource
from cinefold.sources.marks import WATERMARKS, START_DATE
from cinefold.sources.scratch import materialize
from cinefold.sources.tables import read_table


def ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row changed since its table's watermark, numbered per table from oldest to newest."""
    return changes.build_change_log(
        read_watched_tables(spark, data_dir), read_watermarks(spark, data_dir)
    )


def affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that the next cycle will refresh, with the reasons."""
    return changes.get_refresh_reasons(*load_catalog_and_changes(spark, data_dir))


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the watermarks that the next cycle would produce, and return the stored values alongside the old ones."""
    catalog = FileSource(data_dir).read(spark)
    watermarks = read_watermarks(spark, data_dir)
    refreshes = changes.get_pending_refreshes(
        catalog, changes.materialize_changes(catalog, watermarks)
    )
    watermark_updates = materialize(
        changes.compute_watermark_updates(refreshes, watermarks)
    )
    saved = (
        create_scratch_store(spark, "marks")
        .commit(WATERMARKS.replace(watermark_updates.select("source", "mark")))
        .read(WATERMARKS)
    )
    return saved.join(watermark_updates.drop("mark"), "source").select(
        "source",
        "old_mark",
        F.col("mark").alias("new_mark"),
        format_watermark("mark").alias("mark_text"),
        "films",
    )


def backfill_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the initial load into chunks of about 500 films, each with the watermark that is safe to save after it."""
    return changes.plan_backfill_chunks(
        read_table(spark, data_dir, "film_work"), START_DATE
    )


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that the sync would rebuild after an update to each genre or person."""
    return summaries.compute_change_fanout(FileSource(data_dir).read(spark))


def apply_row_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the write log into the film, genre and person tables, store the result, and return all rows."""
    writes = materialize(
        updates.get_latest_writes(read_table(spark, data_dir, "row_updates"))
    )
    overwrites = [
        REPLICAS[name].replace(
            updates.upsert(df, updates.project_table_rows(writes, name))
        )
        for name, df in read_watched_tables(spark, data_dir).items()
    ]
    snapshot = create_scratch_store(spark, "tables").commit(*overwrites)
    table_dfs = [
        snapshot.read(table)
        .select(F.lit(name).alias("source"), "*")
        .withColumnRenamed("full_name", "name")
        for name, table in REPLICAS.items()
    ]
    all_rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), table_dfs
    )
    return all_rows.join(
        writes.select("source", "id", "update_id"), ["source", "id"], "left"
    ).select(
        "source",
        "id",
        "title",
        "description",
        "rating",
        "name",
        "modified",
        "update_id",
    )


def missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes missed by polling on ``modified``."""
    return updates.find_missed_updates(
        read_table(spark, data_dir, "row_updates"), read_watermarks(spark, data_dir)
    )


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document affected by the write log actually changes, and in which fields."""
    return updates.compute_document_changes(
        FileSource(data_dir).read(spark), read_table(spark, data_dir, "row_updates")
    )
