"""Input readers for a data directory, and isolated copies of its documents and watermarks for jobs that modify them."""

from pyspark.sql import DataFrame, SparkSession

from cinefold.functions.text import Analyzer
from cinefold.operators.changes import materialize_changes
from cinefold.plans.sync import SyncJob
from cinefold.schemas import WATCHED_TABLES
from cinefold.sources.catalog import Catalog, CatalogSource, FileSource
from cinefold.sources.collection import open_collection
from cinefold.sources.marks import WATERMARKS, Watermarks, collect_watermarks
from cinefold.sources.scratch import new_scratch_path
from cinefold.sources.store import Store
from cinefold.sources.tables import read_table, read_tables, table_path
from cinefold.streaming.feed import Feed


def read_watched_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the film, genre and person tables, keyed by table name."""
    return dict(
        zip(WATCHED_TABLES, read_tables(spark, data_dir, *WATCHED_TABLES), strict=True)
    )


def read_watermarks(spark: SparkSession, data_dir: str) -> Watermarks:
    """Read the watermarks from ``sync_marks``."""
    return collect_watermarks(read_table(spark, data_dir, "sync_marks"))


def load_catalog_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[Catalog, DataFrame]:
    """Load the catalog and the rows changed since the watermarks in ``sync_marks``."""
    catalog = FileSource(data_dir).read(spark)
    return catalog, materialize_changes(catalog, read_watermarks(spark, data_dir))


def load_documents_and_analyzer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Analyzer]:
    """Load the stored documents and build an analyzer from the ``stop_words`` table."""
    documents, stop_words = read_tables(spark, data_dir, "movies", "stop_words")
    return documents, Analyzer.from_stop_words(stop_words)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create a store in scratch space."""
    return Store(spark, new_scratch_path(spark, label))


def clone_collection(spark: SparkSession, data_dir: str) -> Store:
    """Create a shallow clone of ``movies``. It shares the existing files, but its writes are isolated."""
    return open_collection(
        spark,
        new_scratch_path(spark, "collection"),
        starting_from=table_path(data_dir, "movies"),
    )


def create_resumed_sync_job(
    spark: SparkSession,
    data_dir: str,
    target: Store,
    source: CatalogSource | None = None,
) -> SyncJob:
    """Create a sync job that writes to ``target`` and resumes from a copy of ``sync_marks``."""
    watermark_store = create_scratch_store(spark, "marks")
    watermark_store.create_if_absent(
        WATERMARKS, starting_from=table_path(data_dir, "sync_marks")
    )
    return SyncJob(
        spark, source or FileSource(data_dir), target.path, watermark_store.path
    )


def create_table_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    """Create a feed that streams a table from the beginning and stops once all rows are consumed."""
    return Feed(table_path(data_dir, table), new_scratch_path(spark, "progress"))
