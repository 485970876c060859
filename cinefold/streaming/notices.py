"""Streaming jobs that maintain the refresh queue, hourly lag and edit burst tables from the change notice feed.

Late notices must always be counted, so none of these streams uses an event-time watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinefold.operators.notices import (
    find_adjacent_bursts,
    sessionize_edits,
    aggregate_hourly_lag,
    merge_queue_entries,
    build_queue_entries,
)
from cinefold.operators.pushdown import filter_by_keys
from cinefold.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from cinefold.sources.catalog import CatalogSource
from cinefold.sources.scratch import materialize
from cinefold.sources.store import Store, Table, Transaction
from cinefold.streaming.feed import Feed

REFRESH_QUEUE = Table(
    "refresh_queue",
    struct_of(
        id=STRING, notices=LONG, first_received=TIMESTAMP, last_received=TIMESTAMP
    ),
    ("id",),
)
HOURLY_LAG = Table(
    "hourly_lag",
    struct_of(
        source=STRING,
        hour_start=TIMESTAMP,
        notices=LONG,
        late_notices=LONG,
        mean_lag_seconds=DOUBLE,
        max_lag_seconds=DOUBLE,
    ),
    ("source", "hour_start"),
)
EDIT_BURSTS = Table(
    "edit_bursts",
    struct_of(
        source=STRING,
        id=STRING,
        first_modified=TIMESTAMP,
        last_modified=TIMESTAMP,
        notices=LONG,
    ),
    ("source", "id", "first_modified"),
    sort_by=("id", "first_modified"),
)


def _read_notices(spark: SparkSession, feed: Feed) -> DataFrame:
    return feed.read_once(spark, "change_notices", "notice_id")


def queue_refreshes(
    spark: SparkSession, feed: Feed, source: CatalogSource, target: str
) -> StreamingQuery:
    """Merge change notices into one pending ``REFRESH_QUEUE`` entry per affected film."""

    def enqueue(transaction: Transaction, notices: DataFrame) -> None:
        films, *link_tables = source.read_tables(
            spark, "film_work", "genre_film_work", "person_film_work"
        )
        candidate_entries = materialize(build_queue_entries(notices, *link_tables))
        new_entries = candidate_entries.join(
            filter_by_keys(films, candidate_entries.select("id")), "id", "left_semi"
        )
        existing_entries = filter_by_keys(
            transaction.read(REFRESH_QUEUE), candidate_entries.select("id")
        )
        transaction.write(
            REFRESH_QUEUE.upsert(
                merge_queue_entries(new_entries.unionByName(existing_entries), "id")
            )
        )

    return feed.start(_read_notices(spark, feed), Store(spark, target), enqueue)


def monitor_lag(spark: SparkSession, feed: Feed, target: str) -> StreamingQuery:
    """Maintain ``HOURLY_LAG``, updating an hour's aggregates whenever a notice for that hour arrives."""

    def upsert_hourly_lag(
        transaction: Transaction, updated_aggregates: DataFrame
    ) -> None:
        transaction.write(HOURLY_LAG.upsert(updated_aggregates))

    return feed.start(
        aggregate_hourly_lag(_read_notices(spark, feed)),
        Store(spark, target),
        upsert_hourly_lag,
    )


def track_edit_bursts(spark: SparkSession, feed: Feed, target: str) -> StreamingQuery:
    """Maintain ``EDIT_BURSTS``, rewriting only bursts near a batch's notices. A late notice may merge two bursts."""

    def update_bursts(transaction: Transaction, notices: DataFrame) -> None:
        adjacent_bursts = materialize(
            find_adjacent_bursts(notices, transaction.read(EDIT_BURSTS))
        )
        bursts = materialize(sessionize_edits(notices, adjacent_bursts))
        transaction.write(
            EDIT_BURSTS.upsert(
                bursts,
                deleting=adjacent_bursts.join(
                    bursts, list(EDIT_BURSTS.key), "left_anti"
                ),
            )
        )

    return feed.start(_read_notices(spark, feed), Store(spark, target), update_bursts)
