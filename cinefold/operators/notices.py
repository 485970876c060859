"""Aggregations over change notices. All of them expect deduplicated notices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.timestamps import MICROSECOND, micros_between, period_number
from cinefold.operators.changes import join_to_films
from cinefold.operators.pushdown import (
    build_in_filter,
    collect_pushdown_values,
    filter_by_keys,
)

LATENESS_THRESHOLD = timedelta(seconds=60)
BURST_GAP = timedelta(minutes=5)
EDITED_ROW_KEY = ["source", "id"]


def lag_micros() -> Column:
    """Return a notice's delivery lag in microseconds. It may be negative because of clock skew."""
    return micros_between("modified", "received_at")


def aggregate_hourly_lag(notices: DataFrame) -> DataFrame:
    """Aggregate volume and delivery lag per source and UTC hour of the edit. Supports batch and streaming input."""
    lag = lag_micros()
    hour_start = F.timestamp_seconds(
        period_number("modified", timedelta(hours=1)) * 3600
    )
    return (
        notices.filter(F.col("modified").isNotNull())
        .groupBy("source", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("notices"),
            F.count_if(lag > LATENESS_THRESHOLD // MICROSECOND).alias("late_notices"),
            # A decimal sum cannot overflow and does not depend on the order of arrival.
            (
                F.sum(lag.cast("decimal(28, 0)")).cast("double") / F.count("*") / 1e6
            ).alias("mean_lag_seconds"),
            (F.max(lag) / 1e6).alias("max_lag_seconds"),
        )
    )


def merge_queue_entries(entries: DataFrame, *key: Column | str) -> DataFrame:
    """Aggregate ``notices``, ``first_received`` and ``last_received`` into one row per key."""
    return entries.groupBy(*key).agg(
        F.sum("notices").alias("notices"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def build_queue_entries(
    notices: DataFrame, genre_links: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return the ``notices`` count and first and last arrival times per affected film, whether or not it exists.

    Notices are pre-aggregated per edited row, so a frequently edited person is joined to their links only once. When
    there are few edited rows, their ids are pushed down as filters on the link tables.
    """
    received_at = F.col("received_at")
    entries = notices.withColumns(
        {
            "notices": F.lit(1),
            "first_received": received_at,
            "last_received": received_at,
        }
    )
    ids = collect_pushdown_values(notices, "id")
    links = genre_links.filter(build_in_filter("genre_id", ids)), credits.filter(
        build_in_filter("person_id", ids)
    )
    film_entries = join_to_films(
        merge_queue_entries(entries, *EDITED_ROW_KEY), *links
    ).distinct()
    return merge_queue_entries(film_entries, F.col("film_work_id").alias("id"))


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("_group", group_key)
        .groupBy(*EDITED_ROW_KEY, "_group")
        .agg(
            F.min("first_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
            F.sum("notices").alias("notices"),
        )
        .drop("_group")
    )


def find_adjacent_bursts(
    notices: DataFrame, bursts: DataFrame, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Find bursts the notices could extend: those for the same row that overlap an hour within ``gap`` of a notice."""

    def explode_hours(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(
                *(
                    period_number(timestamp, timedelta(hours=1))
                    for timestamp in (start, end)
                )
            )
        )

    modified = F.col("modified")
    affected_keys = notices.select(
        explode_hours(modified - F.lit(gap), modified + F.lit(gap)).alias("hour"),
        *EDITED_ROW_KEY
    ).distinct()
    bursts_by_hour = bursts.withColumn(
        "hour", explode_hours(F.col("first_modified"), F.col("last_modified"))
    )
    return filter_by_keys(bursts_by_hour, affected_keys).drop("hour").distinct()


def sessionize_edits(
    notices: DataFrame,
    existing_bursts: DataFrame | None = None,
    gap: timedelta = BURST_GAP,
) -> DataFrame:
    """Sessionize each row's edits into bursts of edits at most ``gap`` apart, merging with any ``existing_bursts``.

    Edits in the same time bucket of length ``gap`` always share a burst and are pre-aggregated. A row's window
    partition then holds at most one interval per bucket, regardless of how many notices the row has.
    """
    modified = F.col("modified")
    edits = notices.filter(modified.isNotNull()).withColumns(
        {"first_modified": modified, "last_modified": modified, "notices": F.lit(1)}
    )
    intervals = _merge_intervals(edits, period_number(modified, gap))
    if existing_bursts is not None:
        intervals = intervals.unionByName(existing_bursts)
    window = Window.partitionBy(*EDITED_ROW_KEY).orderBy("first_modified")
    previous_end = F.max("last_modified").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", micros_between(previous_end, "first_modified") > gap // MICROSECOND
    )
    return _merge_intervals(flagged, F.count_if("opens").over(window))
