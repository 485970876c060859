"""Detect changed catalog rows and join them through the link tables to the films they affect."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.operators.denormalize import filter_by_foreign_key
from cinefold.operators.ranking import add_row_numbers
from cinefold.schemas import WATCHED_TABLES
from cinefold.sources.catalog import Catalog
from cinefold.sources.marks import Watermarks
from cinefold.sources.scratch import materialize
from cinefold.sources.screens import apply_bloom_filter


def filter_changed_since(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return rows modified strictly after the watermark. Rows with a null ``modified`` are excluded."""
    return df.filter(F.col("modified") > F.lit(watermark))


def get_changed_rows(
    tables: Mapping[str, DataFrame], watermarks: Watermarks
) -> DataFrame:
    """Return ``(source, id, modified)`` for every changed row of the tables listed in ``watermarks``."""
    table_changes = [
        filter_changed_since(tables[source], watermark).select(
            F.lit(source).alias("source"), "id", "modified"
        )
        for source, watermark in watermarks.items()
    ]
    return reduce(DataFrame.unionByName, table_changes)


def build_change_log(
    tables: Mapping[str, DataFrame], watermarks: Watermarks
) -> DataFrame:
    """Return the changed rows with a per-table sequence number ``change_no``, oldest first."""
    return add_row_numbers(
        get_changed_rows(tables, watermarks),
        ["source"],
        ["modified", "id"],
        "change_no",
    )


def join_to_films(
    df: DataFrame, genre_links: DataFrame, credits: DataFrame
) -> DataFrame:
    """Join each ``(source, id, ...)`` row to its films, producing one row per link with the ``film_work_id``.

    A film maps to itself, and a genre or person to each linked film, in any role. Unknown sources are dropped.
    The films are not guaranteed to exist. Deduplicate the input first, or heavily linked rows multiply the fan-out.
    """

    def filter_source(source: str) -> DataFrame:
        return df.filter(F.col("source") == source)

    def join_links(links: DataFrame, source: str) -> DataFrame:
        pairs = links.select(F.col(f"{source}_id").alias("id"), "film_work_id")
        return (
            pairs
            if df.isStreaming
            else apply_bloom_filter(pairs, filter_source(source).select("id"))
        ).join(filter_source(source), "id")

    film_rows = filter_source("film_work").withColumn("film_work_id", F.col("id"))
    return film_rows.unionByName(join_links(genre_links, "genre")).unionByName(
        join_links(credits, "person")
    )


def get_affected_film_ids(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the distinct film ids that ``(source, id)`` rows map to, whether or not the films exist."""
    joined = join_to_films(
        df.select("source", "id").distinct(),
        catalog.genre_film_work,
        catalog.person_film_work,
    )
    return joined.select(F.col("film_work_id").alias("id")).distinct()


def materialize_changes(catalog: Catalog, watermarks: Watermarks) -> DataFrame:
    """Materialize a single snapshot of the changed rows.

    Affected films and new watermarks must both come from this snapshot: a second read could see a later edit and
    advance a watermark past a change that was never loaded. Materializing also gives Spark size statistics for the
    small change set, which avoids shuffling the link tables.
    """
    return materialize(get_changed_rows(catalog._asdict(), watermarks))


def _map_changes_to_films(catalog: Catalog, changes: DataFrame) -> DataFrame:
    joined = join_to_films(changes, catalog.genre_film_work, catalog.person_film_work)
    return joined.select(
        F.col("film_work_id").alias("id"),
        "source",
        F.col("id").alias("changed_id"),
        "modified",
    )


def get_pending_refreshes(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Return one row per film that needs a refresh, regardless of how many changes affect it.

    The result has ``id`` and one column per watched table, holding the timestamp of that table's latest change
    affecting the film, or null. Changed rows without a film are dropped, so they never advance a watermark.
    """
    latest = [
        F.max(F.when(F.col("source") == source, F.col("modified"))).alias(source)
        for source in WATCHED_TABLES
    ]
    return filter_by_foreign_key(
        _map_changes_to_films(catalog, changes).groupBy("id").agg(*latest),
        "id",
        catalog.film_work,
    )


def compute_watermark_updates(
    refreshes: DataFrame, watermarks: Watermarks
) -> DataFrame:
    """Return each source's ``old_mark``, new ``mark`` and count of ``films`` from :func:`get_pending_refreshes`."""
    updates = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(watermark).alias("old_mark"),
            F.coalesce(F.max(source), F.lit(watermark)).alias("mark"),
            F.count(source).alias("films"),
        )
        for source, watermark in watermarks.items()
    ]
    return refreshes.agg(F.array(*updates).alias("moves")).select(F.inline("moves"))


def get_refresh_reasons(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Report, for each film that needs a refresh, whether its own row changed and how many genres and people did."""
    source = F.col("source")
    reasons = (
        _map_changes_to_films(catalog, changes)
        .distinct()
        .groupBy("id")
        .agg(
            F.bool_or(source == "film_work").alias("own_change"),
            F.count_if(source == "genre").alias("changed_genres"),
            F.count_if(source == "person").alias("changed_people"),
        )
    )
    return filter_by_foreign_key(reasons, "id", catalog.film_work)


def get_latest_dimension_edits(catalog: Catalog) -> DataFrame:
    """Return the latest edit time of each film's genres (``genre_modified``) and people (``person_modified``)."""

    def get_last_modified(source: str, links: DataFrame) -> DataFrame:
        edits = links.join(catalog.table(source), F.col(f"{source}_id") == F.col("id"))
        return edits.groupBy(F.col("film_work_id").alias("id")).agg(
            F.max("modified").alias(f"{source}_modified")
        )

    return (
        catalog.film_work.select("id")
        .join(get_last_modified("genre", catalog.genre_film_work), "id", "left")
        .join(get_last_modified("person", catalog.person_film_work), "id", "left")
    )


def plan_backfill_chunks(
    films: DataFrame, start_date: datetime, chunk_size: int = 500
) -> DataFrame:
    """Split the films changed since ``start_date`` into chunks of about ``chunk_size``, oldest first.

    Films that share a timestamp stay in one chunk, so ``chunk_mark`` can be saved as the watermark after each chunk
    without skipping any films.
    """
    changed_films = filter_changed_since(films, start_date).select("id", "modified")
    window = Window.partitionBy("chunk_no")
    # One row per timestamp, so a chunk's window holds at most ``chunk_size`` rows even after a bulk edit.
    timestamps = (
        add_row_numbers(changed_films, [], ["modified", "id"], "place")
        .groupBy("modified")
        .agg(
            F.floor((F.min("place") - 1) / chunk_size).alias("chunk_no"),
            F.count("*").alias("films"),
        )
        .withColumns(
            {
                "chunk_size": F.sum("films").over(window),
                "chunk_mark": F.max("modified").over(window),
            }
        )
    )
    return changed_films.join(timestamps, "modified").select(
        "id", "chunk_no", "chunk_size", "chunk_mark"
    )
