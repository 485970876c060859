"""Operators for a log of full-row writes to the film, genre and person tables. Writes may be late or duplicated."""

from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.documents import differing_fields
from cinefold.functions.timestamps import period_number
from cinefold.operators.changes import get_affected_film_ids
from cinefold.operators.denormalize import build_documents_for_films
from cinefold.operators.ranking import get_latest_records
from cinefold.schemas import CONTENT_COLUMNS, TABLE_SCHEMAS, WATCHED_TABLES
from cinefold.sources.catalog import Catalog
from cinefold.sources.marks import Watermarks
from cinefold.sources.scratch import materialize
from cinefold.sources.screens import anti_join_keys

# Ordering columns for last-write-wins resolution of writes to the same row.
WRITE_ORDER = ("committed_at", "update_id")

POLL_INTERVAL = timedelta(seconds=1)


def get_latest_writes(updates: DataFrame) -> DataFrame:
    """Return the latest write for each row, ignoring writes to unknown tables."""
    return get_latest_records(
        updates.filter(F.col("source").isin(*WATCHED_TABLES)),
        ["source", "id"],
        WRITE_ORDER,
    )


def filter_newer_writes(updates: DataFrame, applied_writes: DataFrame) -> DataFrame:
    """Return the latest write for each row, unless ``applied_writes`` already has the same or a later one."""
    write_order = F.struct(*WRITE_ORDER)
    last_applied = applied_writes.select("source", "id", write_order.alias("applied"))
    candidates = get_latest_writes(updates).join(last_applied, ["source", "id"], "left")
    return candidates.filter(
        F.col("applied").isNull() | (write_order > F.col("applied"))
    ).drop("applied")


def project_table_rows(writes: DataFrame, source: str) -> DataFrame:
    """Filter the writes to one table and project them onto its schema."""
    table_writes = writes.filter(F.col("source") == source)
    return table_writes.withColumn("full_name", F.col("name")).select(
        *TABLE_SCHEMAS[source].names
    )


def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``existing`` with ``updates`` upserted by ``id``."""
    return anti_join_keys(existing, updates.select("id")).unionByName(updates)


def apply_writes(catalog: Catalog, writes: DataFrame) -> Catalog:
    """Upsert the output of :func:`get_latest_writes` into the catalog as full rows. Link tables are unchanged."""
    merged = {
        source: upsert(catalog.table(source), project_table_rows(writes, source))
        for source in WATCHED_TABLES
    }
    return catalog._replace(**merged)


def compute_document_changes(catalog: Catalog, updates: DataFrame) -> DataFrame:
    """Classify each affected film's document as created, changed or unchanged, and list the changed fields."""
    writes = materialize(get_latest_writes(updates))
    affected_ids = materialize(get_affected_film_ids(writes, catalog))

    def build_documents(state: Catalog, alias: str) -> DataFrame:
        return build_documents_for_films(state, affected_ids).select(
            "id", F.struct(*CONTENT_COLUMNS).alias(alias)
        )

    joined = build_documents(apply_writes(catalog, writes), "after").join(
        build_documents(catalog, "before"), "id", "left"
    )
    before, after = F.col("before"), F.col("after")
    outcome = (
        F.when(before.isNull(), "created")
        .when(before == after, "unchanged")
        .otherwise("changed")
    )
    fields = F.when(before.isNull(), F.array()).otherwise(
        differing_fields(before, after, ignore_order=False)
    )
    return joined.select("id", outcome.alias("outcome"), fields.alias("fields"))


def _compute_poll_watermarks(writes: DataFrame, watermarks: Watermarks) -> DataFrame:
    """Return ``(source, poll, mark)``: the watermark at each poll, based on the writes seen by earlier polls.

    The running maximum is computed within each day and then across days, so no window partition holds more than one
    day of polls.
    """
    day = F.floor(F.col("poll") / (timedelta(days=1) / POLL_INTERVAL))
    polls = writes.groupBy("source", day.alias("day"), "poll").agg(
        F.max("modified").alias("seen")
    )

    def max_seen_before(order_col: str, *keys: str) -> Column:
        return F.max("seen").over(
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    days = (
        polls.groupBy("source", "day")
        .agg(F.max("seen").alias("seen"))
        .select(
            "source",
            "day",
            max_seen_before("day", "source").alias("seen_on_earlier_days"),
        )
    )
    saved_watermark = F.create_map(
        *map(F.lit, chain.from_iterable(watermarks.items()))
    )[F.col("source")]
    watermark = F.greatest(
        saved_watermark,
        F.col("seen_on_earlier_days"),
        max_seen_before("poll", "source", "day"),
    )
    return polls.join(days, ["source", "day"]).select(
        "source", "poll", watermark.alias("mark")
    )


def find_missed_updates(updates: DataFrame, watermarks: Watermarks) -> DataFrame:
    """Find writes that polling once a second misses because they became visible after the watermark passed them.

    ``recovered`` is true if another write to the row, detected by the same or a later poll, triggers a refresh anyway.
    """
    writes = (
        updates.filter(F.col("source").isin(*watermarks))
        .select(
            "update_id",
            "source",
            "id",
            "modified",
            period_number("committed_at", POLL_INTERVAL).alias("poll"),
        )
        .distinct()
    )
    with_watermarks = writes.join(
        materialize(_compute_poll_watermarks(writes, watermarks)), ["source", "poll"]
    )
    is_detected = F.coalesce(F.col("modified") > F.col("mark"), F.lit(False))
    last_detected = (
        with_watermarks.filter(is_detected)
        .groupBy("source", "id")
        .agg(F.max("poll").alias("last_noticed"))
    )
    is_recovered = F.coalesce(F.col("last_noticed") >= F.col("poll"), F.lit(False))
    return (
        with_watermarks.filter(~is_detected)
        .join(materialize(last_detected), ["source", "id"], "left")
        .select(
            "update_id",
            "source",
            "id",
            "modified",
            "mark",
            is_recovered.alias("recovered"),
        )
    )
