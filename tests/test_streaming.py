"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cinefold.plans.answer import RESPONSES
from cinefold.plans.index import FIELDS, POSTINGS, TERMS, build_index
from cinefold.plans.load import LEDGER, QUARANTINE
from cinefold.sources.catalog import FileSource
from cinefold.sources.collection import DOCUMENTS, open_collection
from cinefold.sources.files import ManifestLog
from cinefold.sources.store import Store
from cinefold.sources.tables import read_table, read_tables, table_path
from cinefold.streaming import catalog, notices, search
from cinefold.streaming.feed import Feed
from tests.four_films import timestamp_at_hour
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    run_reference_query,
    collect_records,
)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return Feed(f"{tmp_path}/feed", f"{tmp_path}/checkpoint", max_files_per_batch=1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


def write_feed_file(feed, arrow_table):
    """Atomically add a Parquet file to the feed. Spark ignores the dot-prefixed temp file until it is renamed."""
    temp_file = Path(feed.path, ".draft")
    pq.write_table(arrow_table, temp_file)
    temp_file.rename(temp_file.with_name(f"{uuid4()}.parquet"))


@pytest.fixture
def run_with_stop(feed, awkward_dir, monkeypatch):
    """Stream a table in two overlapping halves, injecting a failure right after the first commit and restarting."""
    original_publish = ManifestLog.publish

    def publish_and_fail(manifest_log, version, contents):
        original_publish(manifest_log, version, contents)
        if contents["progress"]:
            raise ConnectionError("stopped for the test")

    def run(table_name, start_query):
        arrow_table = pq.read_table(table_path(awkward_dir, table_name))
        write_feed_file(feed, arrow_table.slice(arrow_table.num_rows // 2))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(ManifestLog, "publish", publish_and_fail)
            start_query().awaitTermination()
        write_feed_file(feed, arrow_table.slice(0, arrow_table.num_rows // 2 + 5))
        start_query().awaitTermination()

    return run


def test_sync_from_notices(spark, awkward_dir, feed, store, run_with_stop):
    open_collection(spark, store.path, starting_from=table_path(awkward_dir, "movies"))
    run_with_stop(
        "change_notices",
        lambda: catalog.sync_from_notices(
            spark, feed, FileSource(awkward_dir), store.path
        ),
    )
    assert_same_rows(
        store.read(DOCUMENTS),
        run_reference_query(awkward_dir, "sync_stream").drop_columns("refreshed"),
    )


def test_sync_from_edits(spark, awkward_dir, feed, store, run_with_stop):
    open_collection(spark, store.path, starting_from=table_path(awkward_dir, "movies"))
    run_with_stop(
        "catalog_edits",
        lambda: catalog.sync_from_edits(
            spark, feed, FileSource(awkward_dir), store.path
        ),
    )
    assert_same_rows(
        store.read(DOCUMENTS),
        run_reference_query(awkward_dir, "sync_deletes").drop_columns("refreshed"),
    )


@pytest.mark.parametrize(
    ("table", "column", "problem", "good_files"),
    [
        ("change_notices", "id", "missing", 0),
        ("change_notices", "id", "null", 1),
        ("change_notices", "modified", "missing", 1),
        ("raw_documents", "body", "missing", 0),
        ("raw_documents", "body", "missing", 1),
        ("catalog_edits", "role", "missing", 1),
        ("row_updates", "rating", "missing", 0),
        ("search_requests", "clauses", "missing", 1),
        ("search_requests", "top_n", "missing", 0),
    ],
)
def test_malformed_file_fails_stream_without_committing(
    spark, awkward_dir, feed, store, table, column, problem, good_files
):
    def run_stream():
        feed.start(
            feed.read(spark, table).select(valid_rows.column_names[0]),
            store,
            lambda *_: None,
        ).awaitTermination()

    valid_rows = pq.read_table(table_path(awkward_dir, table))
    for _ in range(good_files):
        write_feed_file(feed, valid_rows)
        run_stream()
    malformed_rows = valid_rows.drop_columns(column)
    write_feed_file(
        feed,
        (
            malformed_rows
            if problem == "missing"
            else create_arrow_table(table, malformed_rows.to_pylist())
        ),
    )
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match=f"{table}: {column} is {problem} in file:"
        ):
            run_stream()
    assert (
        store.snapshot().version
        == len(list(Path(feed.checkpoint).glob("commits/[0-9]")))
        == good_files
    )


def test_sync_from_row_updates(spark, awkward_dir, feed, store, run_with_stop):
    source = FileSource(awkward_dir)
    run_with_stop(
        "row_updates",
        lambda: catalog.sync_from_row_updates(spark, feed, source, store.path),
    )
    assert_same_rows(
        store.read(DOCUMENTS), run_reference_query(awkward_dir, "stream_row_updates")
    )


def test_refresh_queue(spark, awkward_dir, feed, store, run_with_stop):
    run_with_stop(
        "change_notices",
        lambda: notices.queue_refreshes(
            spark, feed, FileSource(awkward_dir), store.path
        ),
    )
    assert_same_rows(
        store.read(notices.REFRESH_QUEUE),
        run_reference_query(awkward_dir, "stream_refresh_queue"),
    )


@pytest.mark.parametrize("redelivery_window", [None, "1 hour"])
def test_hourly_lag(spark, awkward_dir, feed, store, run_with_stop, redelivery_window):
    feed = replace(feed, redelivery_window=redelivery_window)
    run_with_stop(
        "change_notices", lambda: notices.monitor_lag(spark, feed, store.path)
    )
    assert_same_rows(
        store.read(notices.HOURLY_LAG),
        run_reference_query(awkward_dir, "stream_sync_lag"),
    )


def test_edit_bursts(spark, awkward_dir, feed, store, run_with_stop):
    run_with_stop(
        "change_notices", lambda: notices.track_edit_bursts(spark, feed, store.path)
    )
    assert_same_rows(
        store.read(notices.EDIT_BURSTS),
        run_reference_query(awkward_dir, "stream_edit_bursts"),
    )


def test_late_notice_merges_two_bursts_in_running_stream(spark, feed, store):
    def ingest_and_get_burst_sizes(*minutes):
        write_feed_file(
            feed,
            create_arrow_table(
                "change_notices",
                [
                    (
                        n,
                        "person",
                        "p1",
                        timestamp_at_hour(n / 60),
                        timestamp_at_hour(99),
                    )
                    for n in minutes
                ],
            ),
        )
        query.processAllAvailable()
        return [
            row["notices"] for row in collect_records(store.read(notices.EDIT_BURSTS))
        ]

    query = notices.track_edit_bursts(
        spark, replace(feed, interval="100 milliseconds"), store.path
    )
    try:
        assert ingest_and_get_burst_sizes(0, 10) == [1, 1]
        assert ingest_and_get_burst_sizes(5) == [3]
        assert sorted(ingest_and_get_burst_sizes(600)) == [1, 3]
        latest = store.snapshot()
        assert (
            latest.changes(notices.EDIT_BURSTS, after=latest.version - 1).count() == 1
        )
    finally:
        query.stop()


def test_search_requests_are_answered_exactly_once(
    spark, awkward_dir, feed, store, run_with_stop, tmp_path
):
    index_path = f"{tmp_path}/index"
    build_index(*read_tables(spark, awkward_dir, "movies", "stop_words"), index_path)
    run_with_stop(
        "search_requests",
        lambda: search.serve_requests(spark, feed, index_path, store.path),
    )
    assert_same_rows(
        store.read(RESPONSES).drop("max_score"),
        run_reference_query(awkward_dir, "run_search_requests"),
    )
