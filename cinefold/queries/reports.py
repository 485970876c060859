"""Audit, listing and summary queries over the catalog and the stored documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators import audit, browse, summaries
from cinefold.operators.changes import get_pending_refreshes
from cinefold.operators.denormalize import build_film_documents
from cinefold.plans import rebuild
from cinefold.queries.workspace import load_catalog_and_changes
from cinefold.sources.catalog import FileSource
from cinefold.sources.scratch import new_scratch_path
from cinefold.sources.tables import read_table, read_tables


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the stored documents and the catalog, and whether the next sync cycle would fix it."""
    catalog, changed_rows = load_catalog_and_changes(spark, data_dir)
    drift = audit.detect_drift(
        read_table(spark, data_dir, "movies"), build_film_documents(catalog)
    ).drop("wanted")
    pending = get_pending_refreshes(catalog, changed_rows).select(
        "id", F.lit(True).alias("next_sync_fixes")
    )
    return drift.join(pending, "id", "left").fillna({"next_sync_fixes": False})


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate links, orphaned links and links with a role that documents ignore."""
    return audit.audit_links(FileSource(data_dir).read(spark))


def document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values, placeholders and inconsistent name lists in the stored documents."""
    return audit.audit_documents(read_table(spark, data_dir, "movies"))


def namesake_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that list the same name twice in a role, which suggests a duplicate person record."""
    return summaries.find_duplicate_names(
        *read_tables(spark, data_dir, "film_work", "person", "person_film_work")
    )


def people_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most credited directors, actors and writers per genre."""
    return browse.most_credited_by_genre(read_table(spark, data_dir, "movies"))


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated stored films per genre."""
    return browse.best_rated_by_genre(read_table(spark, data_dir, "movies"))


def title_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full collection by title, ten documents per page."""
    return browse.paginate_by_title(read_table(spark, data_dir, "movies"))


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per person, with their roles, film count and ten highest-rated films."""
    return rebuild.rebuild_people(
        spark, FileSource(data_dir), new_scratch_path(spark, "people")
    )


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary document per genre."""
    return rebuild.rebuild_genres(
        spark, FileSource(data_dir), new_scratch_path(spark, "genres")
    )
