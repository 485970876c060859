"""Queries that build the documents and keep them in sync with the catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.plans import rebuild
from cinefold.plans.replay import ReplaySource
from cinefold.plans.sync import SyncJob
from cinefold.queries.workspace import (
    clone_collection,
    create_scratch_store,
    create_resumed_sync_job,
)
from cinefold.sources.bulk import read_bulk_files
from cinefold.sources.catalog import FileSource
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.scratch import new_scratch_path
from cinefold.sources.store import VERSION
from cinefold.sources.tables import read_table

# The as-of time at which each replayed poll reads the catalog. The last poll sees all writes.
POLL_TIMES = (datetime(2025, 7, 2, tzinfo=UTC), datetime(2025, 7, 3, tzinfo=UTC), None)


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the five catalog tables, and count the rows, nulls and distinct values of each copied column."""
    return rebuild.snapshot_catalog(
        spark, FileSource(data_dir), new_scratch_path(spark, "snapshot")
    )


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested document per film and return the collection."""
    return rebuild.rebuild_collection(
        spark, FileSource(data_dir), new_scratch_path(spark, "collection")
    )


def export_bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all film documents as bulk-load files, then read the files back."""
    return read_bulk_files(
        spark,
        rebuild.export_catalog(
            spark, FileSource(data_dir), new_scratch_path(spark, "export")
        ),
    )


def repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored documents with the catalog, and return the inserts, replacements and deletes applied."""
    return rebuild.repair_collection(
        spark, FileSource(data_dir), clone_collection(spark, data_dir).path
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first sync cycle, starting with no documents or watermarks, and return the collection."""
    job = SyncJob(
        spark,
        FileSource(data_dir),
        new_scratch_path(spark, "collection"),
        new_scratch_path(spark, "marks"),
    )
    job.run_cycle()
    return job.collection.read(DOCUMENTS)


def sync_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync cycle and return each document with its ``action``: inserted, replaced or kept."""
    collection = clone_collection(spark, data_dir)
    initial_snapshot = collection.snapshot()
    create_resumed_sync_job(spark, data_dir, collection).run_cycle()
    documents = collection.snapshot().read_with_versions(DOCUMENTS)
    is_upserted = F.col(VERSION) > initial_snapshot.version
    existing_ids = initial_snapshot.read(DOCUMENTS).select(
        "id", F.lit("replaced").alias("action")
    )
    upserted = (
        documents.filter(is_upserted)
        .join(existing_ids, "id", "left")
        .fillna({"action": "inserted"})
    )
    return upserted.unionByName(
        documents.filter(~is_upserted).withColumn("action", F.lit("kept"))
    ).drop(VERSION)


def sync_poll_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll three times while replaying ``row_updates``. ``last_cycle`` is the poll that last wrote each document."""
    collection = clone_collection(spark, data_dir)
    source = ReplaySource(
        FileSource(data_dir), read_table(spark, data_dir, "row_updates")
    )
    polls = create_resumed_sync_job(spark, data_dir, collection, source).poll(
        pause_seconds=0
    )
    versions = [collection.snapshot().version]
    for poll_time in POLL_TIMES:
        source.advance_to(poll_time)
        next(polls)
        versions.append(collection.snapshot().version)
    # An idle poll repeats the previous version, so a version's first occurrence identifies the poll that wrote it.
    last_cycle = F.array_position(F.lit(versions), F.col(VERSION)).cast("int") - 1
    return (
        collection.snapshot()
        .read_with_versions(DOCUMENTS)
        .withColumn("last_cycle", last_cycle)
        .drop(VERSION)
    )


def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the document and watermark commits, restart the sync and return the collection."""
    interrupted_job = create_resumed_sync_job(
        spark, data_dir, clone_collection(spark, data_dir)
    )
    interrupted_job.store_documents()
    restarted_job = SyncJob(
        spark, FileSource(data_dir), interrupted_job.target, interrupted_job.state
    )
    restarted_job.run_cycle()
    return restarted_job.collection.read(DOCUMENTS)


def _sync_single_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Sync one table's changes and return the affected documents, with their latest change time as ``change_ts``."""
    job = create_resumed_sync_job(
        spark, data_dir, create_scratch_store(spark, "collection")
    )
    refreshes = job.run_cycle([source]).refreshes
    return job.collection.read(DOCUMENTS).join(
        refreshes.select("id", F.col(source).alias("change_ts")), "id"
    )


def refresh_changed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and load the document of every film whose ``film_work`` row changed."""
    return _sync_single_source(spark, data_dir, "film_work")


def refresh_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and load the full document of every film linked to a changed genre."""
    return _sync_single_source(spark, data_dir, "genre")


def refresh_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and load the full document of every film linked to a changed person, in any role."""
    return _sync_single_source(spark, data_dir, "person")
