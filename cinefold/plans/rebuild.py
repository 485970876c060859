"""Full-catalog jobs: snapshot or export the catalog, and rebuild or repair the collections derived from it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators.audit import profile_columns, detect_drift
from cinefold.operators.denormalize import build_film_documents
from cinefold.operators.summaries import build_genre_documents, build_person_documents
from cinefold.schemas import CATALOG_TABLES
from cinefold.session import run_concurrently
from cinefold.sources.bulk import DEFAULT_INDEX_NAME, write_bulk_files
from cinefold.sources.catalog import CatalogSource, FileSource
from cinefold.sources.collection import (
    DOCUMENTS,
    GENRE_DOCUMENTS,
    PERSON_DOCUMENTS,
    open_collection,
)
from cinefold.sources.files import VersionedOutput
from cinefold.sources.scratch import materialize
from cinefold.sources.store import Store
from cinefold.sources.tables import table_path


def snapshot_catalog(
    spark: SparkSession, source: CatalogSource, target: str
) -> DataFrame:
    """Copy each of the five tables unchanged to a new directory, and return a column profile of the snapshot.

    The snapshot can be read as a :class:`FileSource`, so large jobs avoid repeated reads against a live database.
    It replaces the previous snapshot only after all five tables are written.
    """
    catalog = source.read(spark)
    with VersionedOutput(spark, target).new() as output_dir:
        run_concurrently(
            spark,
            lambda name: catalog.table(name).write.parquet(
                table_path(output_dir, name)
            ),
            CATALOG_TABLES,
        )
    snapshot = FileSource(output_dir).read(spark)
    return reduce(
        DataFrame.unionByName,
        (profile_columns(snapshot.table(name), name) for name in CATALOG_TABLES),
    )


def rebuild_collection(
    spark: SparkSession, source: CatalogSource, target: str
) -> DataFrame:
    """Overwrite the collection at ``target`` with one document per film, and return the stored documents."""
    documents = build_film_documents(source.read(spark))
    return (
        open_collection(spark, target)
        .commit(DOCUMENTS.replace(documents))
        .read(DOCUMENTS)
    )


def rebuild_people(
    spark: SparkSession, source: CatalogSource, target: str
) -> DataFrame:
    """Overwrite the person documents at ``target``, and return the stored documents."""
    documents = build_person_documents(
        *source.read_tables(spark, "film_work", "person", "person_film_work")
    )
    return (
        Store(spark, target)
        .commit(PERSON_DOCUMENTS.replace(documents))
        .read(PERSON_DOCUMENTS)
    )


def rebuild_genres(
    spark: SparkSession, source: CatalogSource, target: str
) -> DataFrame:
    """Overwrite the genre documents at ``target``, and return the stored documents."""
    documents = build_genre_documents(
        *source.read_tables(spark, "film_work", "genre", "genre_film_work")
    )
    return (
        Store(spark, target)
        .commit(GENRE_DOCUMENTS.replace(documents))
        .read(GENRE_DOCUMENTS)
    )


def repair_collection(
    spark: SparkSession, source: CatalogSource, target: str
) -> DataFrame:
    """Reconcile the collection with the catalog using the fewest writes, and return each with its ``action``."""
    collection = open_collection(spark, target)
    drift = detect_drift(
        collection.read(DOCUMENTS), build_film_documents(source.read(spark))
    )
    status = F.col("status")
    action = (
        F.when(status == "missing", "insert")
        .when(status == "orphan", "delete")
        .otherwise("replace")
    )
    writes = materialize(drift.select("id", "wanted.*", action.alias("action")))
    if not writes.isEmpty():
        is_delete = F.col("action") == "delete"
        collection.commit(
            DOCUMENTS.upsert(
                writes.filter(~is_delete).drop("action"),
                deleting=writes.filter(is_delete),
            )
        )
    return writes


def export_catalog(
    spark: SparkSession,
    source: CatalogSource,
    target: str,
    index_name: str = DEFAULT_INDEX_NAME,
) -> str:
    """Write all film documents as bulk-load files under ``target``, and return the output directory."""
    return write_bulk_files(
        build_film_documents(source.read(spark)), target, index_name
    )
