"""Queries that run a streaming job until its feed is fully consumed, then return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.text import Analyzer
from cinefold.plans.answer import RESPONSES
from cinefold.plans.index import POSTINGS, build_index
from cinefold.plans.load import get_submission_history
from cinefold.queries.workspace import (
    clone_collection,
    create_scratch_store,
    create_table_feed,
)
from cinefold.sources.catalog import FileSource
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.store import VERSION
from cinefold.sources.tables import read_table, read_tables
from cinefold.streaming import catalog, ingest, notices, search


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all change notices and return the collection, with ``refreshed`` flagging rebuilt documents."""
    collection = clone_collection(spark, data_dir)
    feed = create_table_feed(spark, data_dir, "change_notices")
    is_refreshed = F.col(VERSION) > collection.snapshot().version
    catalog.sync_from_notices(
        spark, feed, FileSource(data_dir), collection.path
    ).awaitTermination()
    return (
        collection.snapshot()
        .read_with_versions(DOCUMENTS)
        .withColumn("refreshed", is_refreshed)
        .drop(VERSION)
    )


def sync_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deletes and link edits and return the collection, with ``refreshed`` flagging rebuilt documents."""
    collection = clone_collection(spark, data_dir)
    feed = create_table_feed(spark, data_dir, "catalog_edits")
    is_refreshed = F.col(VERSION) > collection.snapshot().version
    catalog.sync_from_edits(
        spark, feed, FileSource(data_dir), collection.path
    ).awaitTermination()
    return (
        collection.snapshot()
        .read_with_versions(DOCUMENTS)
        .withColumn("refreshed", is_refreshed)
        .drop(VERSION)
    )


def stream_row_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full ``row_updates`` change log and return all film documents."""
    store = create_scratch_store(spark, "replica")
    feed = create_table_feed(spark, data_dir, "row_updates")
    catalog.sync_from_row_updates(
        spark, feed, FileSource(data_dir), store.path
    ).awaitTermination()
    return store.read(DOCUMENTS)


def stream_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid submission per id into a new collection, and return it with a count of valid ``versions``."""
    collection = create_scratch_store(spark, "collection")
    ingest.ingest_documents(
        spark, create_table_feed(spark, data_dir, "raw_documents"), collection.path
    ).awaitTermination()
    snapshot = collection.snapshot()
    return snapshot.read(DOCUMENTS).join(get_submission_history(snapshot), "id")


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the submissions into the indexed collection and return the postings."""
    collection = clone_collection(spark, data_dir)
    ingest.attach_index(collection, read_table(spark, data_dir, "stop_words"))
    ingest.ingest_documents(
        spark, create_table_feed(spark, data_dir, "raw_documents"), collection.path
    ).awaitTermination()
    return collection.read(POSTINGS)


def stream_genre_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per genre before and after streaming the submissions into the collection."""
    collection = clone_collection(spark, data_dir)
    ingest.attach_genre_counts(collection)
    initial_counts = collection.read(ingest.GENRE_COUNTS).withColumnRenamed(
        "doc_count", "start_count"
    )
    ingest.ingest_documents(
        spark, create_table_feed(spark, data_dir, "raw_documents"), collection.path
    ).awaitTermination()
    return initial_counts.join(
        collection.read(ingest.GENRE_COUNTS), "genre", "full"
    ).fillna(0)


def stream_refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pending refresh for each film referenced by the change notices."""
    store = create_scratch_store(spark, "queue")
    feed = create_table_feed(spark, data_dir, "change_notices")
    notices.queue_refreshes(
        spark, feed, FileSource(data_dir), store.path
    ).awaitTermination()
    return store.read(notices.REFRESH_QUEUE)


def stream_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly volume and delivery lag of the change notices, per source."""
    store = create_scratch_store(spark, "lag")
    notices.monitor_lag(
        spark, create_table_feed(spark, data_dir, "change_notices"), store.path
    ).awaitTermination()
    return store.read(notices.HOURLY_LAG)


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each row's edits into bursts with gaps of at most five minutes. Each burst needs only one refresh."""
    store = create_scratch_store(spark, "bursts")
    notices.track_edit_bursts(
        spark, create_table_feed(spark, data_dir, "change_notices"), store.path
    ).awaitTermination()
    return store.read(notices.EDIT_BURSTS)


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve streaming search requests from a stored index. Facet responses are computed but not returned."""
    index = create_scratch_store(spark, "index")
    store = create_scratch_store(spark, "responses")
    build_index(*read_tables(spark, data_dir, "movies", "stop_words"), index.path)
    feed = create_table_feed(spark, data_dir, "search_requests")
    search.serve_requests(spark, feed, index.path, store.path).awaitTermination()
    return (
        store.read(RESPONSES).filter(F.col("kind") != "terms").drop("kind", "buckets")
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each matching pair of a valid submission and a saved ``match`` request."""
    saved_requests, stop_words = read_tables(
        spark, data_dir, "search_requests", "stop_words"
    )
    store = create_scratch_store(spark, "alerts")
    feed = create_table_feed(spark, data_dir, "raw_documents")
    search.generate_alerts(
        spark, feed, saved_requests, Analyzer.from_stop_words(stop_words), store.path
    ).awaitTermination()
    return store.read(search.ALERTS)
