"""Process a log of catalog row deletes and link inserts and deletes. Edits may arrive late or be duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.operators.pushdown import filter_by_keys
from cinefold.operators.ranking import get_latest_records
from cinefold.schemas import LINK_TABLES, WATCHED_TABLES

LINK_KEY_COLUMNS = ("source", "target_id", "role_key", "id")
# Sort order for resolving edits to the same link: last write wins.
EDIT_ORDER_COLUMNS = ("committed_at", "edit_id")


def _role_key(role: Column) -> Column:
    """Encode a role as a non-null join key, so that a null role matches only another null role."""
    return F.coalesce(F.concat(F.lit("="), role), F.lit(""))


def get_deleted_rows(edits: DataFrame) -> DataFrame:
    """Return the distinct ``(source, id)`` of deleted films, genres and people."""
    deletes = edits.filter(
        (F.col("action") == "delete") & F.col("source").isin(*WATCHED_TABLES)
    )
    return deletes.select("source", "id").distinct()


def get_link_edits(edits: DataFrame) -> DataFrame:
    """Return link inserts and deletes with their ``LINK_KEY_COLUMNS``. Role is part of the key only for credits."""
    is_valid = (
        F.col("action").isin("insert", "delete")
        & F.col("source").isin(*LINK_TABLES)
        & F.isnotnull("target_id")
    )
    role = F.when(F.col("source") == "person_film_work", F.col("role"))
    return edits.filter(is_valid).withColumn("role_key", _role_key(role))


def get_latest_unapplied_link_edits(edits: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each link's latest edit from :func:`get_link_edits`, unless it or a later one was already ``applied``."""
    version = F.struct(*EDIT_ORDER_COLUMNS)
    last_applied = filter_by_keys(applied, edits.select(*LINK_KEY_COLUMNS)).select(
        *LINK_KEY_COLUMNS, version.alias("applied")
    )
    candidates = get_latest_records(edits, LINK_KEY_COLUMNS, EDIT_ORDER_COLUMNS).join(
        last_applied, list(LINK_KEY_COLUMNS), "left"
    )
    return candidates.filter(
        F.col("applied").isNull() | (version > F.col("applied"))
    ).drop("applied")


def apply_link_edits(
    links: DataFrame, latest_edits: DataFrame, table: str
) -> tuple[DataFrame, DataFrame]:
    """Apply the latest edits for link ``table``, returning the affected (film, target) keys and their updated rows."""
    keys = links.columns[:2]
    edits = latest_edits.filter(F.col("source") == table).withColumnsRenamed(
        dict(zip(("id", "target_id"), keys, strict=True))
    )
    role = F.col("role") if "role" in links.columns else F.lit(None)
    existing = filter_by_keys(links, edits.select(*reversed(keys))).withColumn(
        "role_key", _role_key(role)
    )
    unchanged = existing.join(edits, [*keys, "role_key"], "left_anti").select(
        *links.columns
    )
    return edits.select(*keys).distinct(), unchanged.union(
        edits.filter(F.col("action") == "insert").select(*links.columns)
    )
