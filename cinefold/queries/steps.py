"""Individual sync steps, exposed as queries for debugging how a document was built."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.documents import names_of
from cinefold.functions.timestamps import format_watermark
from cinefold.operators import changes, denormalize
from cinefold.queries.workspace import (
    load_catalog_and_changes,
    clone_collection,
    read_watermarks,
    read_watched_tables,
)
from cinefold.schemas import NAME_LISTS
from cinefold.sources import bulk
from cinefold.sources.catalog import FileSource
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.tables import read_table, read_tables


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film, genre and person rows modified strictly after their table's watermark."""
    return changes.get_changed_rows(
        read_watched_tables(spark, data_dir), read_watermarks(spark, data_dir)
    )


def cast_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each film's ``modified`` timestamp as a watermark string, then cast it back to a timestamp."""
    formatted = read_table(spark, data_dir, "film_work").select(
        "id", format_watermark("modified").alias("modified_text")
    )
    return formatted.withColumn("modified", F.col("modified_text").cast("timestamp"))


def merge_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film that needs a refresh, with the latest change affecting it from each watched table."""
    return changes.get_pending_refreshes(*load_catalog_and_changes(spark, data_dir))


def restrict_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct film rows affected by the change notices."""
    catalog = FileSource(data_dir).read(spark)
    affected_ids = changes.get_affected_film_ids(
        read_table(spark, data_dir, "change_notices"), catalog
    )
    return denormalize.restrict_to_films(catalog, affected_ids).film_work


def max_dimension_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest genre and person modification timestamps for each film."""
    return changes.get_latest_dimension_edits(FileSource(data_dir).read(spark))


def join_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their genre links and genre names. A film without links gets one row of nulls."""
    films, links, genres = read_tables(
        spark, data_dir, "film_work", "genre_film_work", "genre"
    )
    film_genres = denormalize.join_genres(links, genres).withColumnRenamed(
        "film_work_id", "id"
    )
    return denormalize.left_join_from_films(film_genres, films)


def join_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their credits (role and person). A film without credits gets one row of nulls."""
    films, credits, people = read_tables(
        spark, data_dir, "film_work", "person_film_work", "person"
    )
    film_people = denormalize.join_people(credits, people).withColumnRenamed(
        "film_work_id", "id"
    )
    return denormalize.left_join_from_films(film_people, films)


def collect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre list of each film document."""
    return denormalize.build_film_documents(FileSource(data_dir).read(spark)).select(
        "id", "genres"
    )


def collect_people_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director, actor and writer lists of each film document."""
    return denormalize.build_film_documents(FileSource(data_dir).read(spark)).select(
        "id", *NAME_LISTS
    )


def extract_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the name lists from each stored document's person lists."""
    name_lists = (
        names_of(F.col(people_col)).alias(names_col)
        for people_col, names_col in NAME_LISTS.items()
    )
    return read_table(spark, data_dir, "movies").select("id", *name_lists)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all film documents and return the collection. Unlike a rebuild, this keeps documents of deleted films."""
    documents = denormalize.build_film_documents(FileSource(data_dir).read(spark))
    return (
        clone_collection(spark, data_dir)
        .commit(DOCUMENTS.upsert(documents))
        .read(DOCUMENTS)
    )


def bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON action and document lines that bulk-load each stored document into a search server."""
    return bulk.build_bulk_actions(read_table(spark, data_dir, "movies"))
