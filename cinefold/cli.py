"""Build, sync, index and search film documents on Spark."""

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cinefold.functions.text import Analyzer
from cinefold.operators.search import analyze_requests
from cinefold.plans import answer, index, load, rebuild
from cinefold.plans.sync import SyncJob
from cinefold.queries.registry import QUERIES
from cinefold.session import build_session
from cinefold.sources import bulk
from cinefold.sources.catalog import (
    LINK_REPLICAS,
    REPLICAS,
    CatalogSource,
    FileSource,
    JdbcSource,
)
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.files import VersionedOutput
from cinefold.sources.marks import START_DATE
from cinefold.sources.stop_words import load_default_stop_words
from cinefold.sources.store import Store
from cinefold.sources.tables import read_parquet
from cinefold.streaming import catalog, ingest, notices, search
from cinefold.streaming.feed import Feed

# Tables written by upsert or append, which benefit from compaction.
INCREMENTAL_TABLES = (
    DOCUMENTS,
    load.LEDGER,
    load.QUARANTINE,
    index.POSTINGS,
    index.TERMS,
    index.FIELDS,
    answer.RESPONSES,
    search.ALERTS,
    catalog.LAST_WRITES,
    catalog.LAST_LINK_EDITS,
    *REPLICAS.values(),
    *LINK_REPLICAS.values(),
    ingest.GENRE_COUNTS,
    notices.REFRESH_QUEUE,
    notices.HOURLY_LAG,
    notices.EDIT_BURSTS,
)

# Database credentials come from the environment, to keep them out of process lists and shell histories.
CREDENTIAL_VARIABLES = {"user": "CINEFOLD_DB_USER", "password": "CINEFOLD_DB_PASSWORD"}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder of exported catalog tables, or a jdbc: URL",
    },
    "--source-format": {
        "default": "parquet",
        "choices": ["parquet", "orc"],
        "help": "format of exported tables",
    },
    "--target": {"required": True, "help": "folder that the job writes to"},
    "--state": {"required": True, "help": "folder that holds the marks"},
    "--start-date": {
        "type": _parse_timestamp,
        "default": START_DATE,
        "help": "first mark, in UTC unless it has an offset",
    },
    "--cycles": {
        "type": int,
        "default": 1,
        "help": "number of cycles, or 0 to poll until interrupted",
    },
    "--pause": {"type": float, "default": 1.0, "help": "seconds between cycles"},
    "--index-name": {
        "default": bulk.DEFAULT_INDEX_NAME,
        "help": "index that the bulk actions name",
    },
    "--submissions": {
        "required": True,
        "help": "Parquet table of submitted JSON documents",
    },
    "--whole-batches": {
        "action": "store_true",
        "help": "let one type error keep its whole batch out",
    },
    "--collection": {"required": True, "help": "folder of the stored documents"},
    "--stop-words": {
        "help": "Parquet table of stop words; by default the usual English and Russian ones"
    },
    "--index": {"required": True, "help": "folder of the stored index"},
    "--requests": {"required": True, "help": "Parquet table of search requests"},
    "--feed": {
        "required": True,
        "help": "folder in which the stream's Parquet files arrive",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '5 seconds'; by default stop when caught up"
    },
    "--redelivery-window": {
        "help": "how long to remember delivered ids, such as '7 days'; by default for ever"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of: " + ", ".join(QUERIES),
    },
    "--data-dir": {"required": True, "help": "folder of Parquet tables"},
    "--output": {
        "help": "new folder for the whole result; by default its first rows are shown"
    },
}
SOURCE_OPTIONS = ("--source", "--source-format")
FEED_OPTIONS = (
    "--feed",
    "--checkpoint",
    "--interval",
    "--redelivery-window",
    "--target",
)

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _build_source(args: Namespace) -> CatalogSource:
    if not args.source.startswith("jdbc:"):
        return FileSource(args.source, args.source_format)
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return JdbcSource(args.source, credentials)


def _load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_parquet(spark, args.stop_words, "stop_words")
        if args.stop_words
        else load_default_stop_words(spark)
    )


def _build_feed(args: Namespace) -> Feed:
    return Feed(
        args.feed,
        args.checkpoint,
        args.interval,
        redelivery_window=args.redelivery_window,
    )


@_register_command(
    "sync",
    *SOURCE_OPTIONS,
    "--target",
    "--state",
    "--start-date",
    "--cycles",
    "--pause",
)
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load catalog changes since the saved watermarks."""
    job = SyncJob(spark, _build_source(args), args.target, args.state, args.start_date)
    print(f"{sum(job.poll(args.cycles or None, args.pause))} documents refreshed")


@_register_command("rebuild", *SOURCE_OPTIONS, "--target")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild the collection with one document per film."""
    print(
        f"{rebuild.rebuild_collection(spark, _build_source(args), args.target).count()} documents stored"
    )


@_register_command("repair", *SOURCE_OPTIONS, "--target")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the collection with the catalog, including deletes and link edits."""
    rebuild.repair_collection(spark, _build_source(args), args.target).groupBy(
        "action"
    ).count().show()


@_register_command("snapshot", *SOURCE_OPTIONS, "--target")
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the five catalog tables to a target that can then be used as a source."""
    rebuild.snapshot_catalog(spark, _build_source(args), args.target).show()


@_register_command("export", *SOURCE_OPTIONS, "--target", "--index-name")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write bulk-load files for a search server; print the output path, superseded paths and index definition."""
    output_dir = rebuild.export_catalog(
        spark, _build_source(args), args.target, args.index_name
    )
    superseded = VersionedOutput(spark, args.target).superseded()
    print(
        json.dumps(
            {
                "folder": output_dir,
                "superseded": superseded,
                "index_definition": bulk.build_index_definition(),
            }
        )
    )


@_register_command("load", "--submissions", "--target", "--whole-batches")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load submitted JSON documents and quarantine those that fail schema validation."""
    load_fn = load.load_batches if args.whole_batches else load.load_submissions
    load_fn(read_parquet(spark, args.submissions, "raw_documents"), args.target)
    snapshot = Store(spark, args.target).snapshot()
    print(
        f"{snapshot.read(DOCUMENTS).count()} documents stored, {snapshot.read(load.QUARANTINE).count()} in quarantine"
    )


@_register_command("index", "--collection", "--stop-words", "--target")
def _index(spark: SparkSession, args: Namespace) -> None:
    """Build or update the search index for a collection."""
    index.sync_index(
        Store(spark, args.collection), _load_stop_words(spark, args), args.target
    )


@_register_command("search", "--index", "--requests", "--target")
def _search(spark: SparkSession, args: Namespace) -> None:
    """Run a table of search requests against a stored index."""
    search_index = index.open_index(Store(spark, args.index).snapshot())
    queries = analyze_requests(
        read_parquet(spark, args.requests, "search_requests"), search_index.analyzer
    )
    answer.answer_requests(search_index, queries, args.target).show()


@_register_command("compact", "--target")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's tables, dropping their history, and list the directories still in use."""
    store = Store(spark, args.target)
    for table in filter(store.snapshot().has, INCREMENTAL_TABLES):
        store.compact(table)
    print(*store.snapshot().folders(), sep="\n")


@_register_command("stream-notices", *SOURCE_OPTIONS, *FEED_OPTIONS)
def _stream_notices(spark: SparkSession, args: Namespace) -> None:
    """Sync the collection from a stream of change notifications."""
    catalog.sync_from_notices(
        spark, _build_feed(args), _build_source(args), args.target
    ).awaitTermination()


@_register_command("stream-writes", *SOURCE_OPTIONS, *FEED_OPTIONS)
def _stream_writes(spark: SparkSession, args: Namespace) -> None:
    """Sync table replicas and the collection from a stream of row updates."""
    catalog.sync_from_row_updates(
        spark, _build_feed(args), _build_source(args), args.target
    ).awaitTermination()


@_register_command("stream-edits", *SOURCE_OPTIONS, *FEED_OPTIONS)
def _stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Sync catalog replicas and the collection from a stream of deletes and link edits."""
    catalog.sync_from_edits(
        spark, _build_feed(args), _build_source(args), args.target
    ).awaitTermination()


@_register_command("stream-documents", *FEED_OPTIONS)
def _stream_documents(spark: SparkSession, args: Namespace) -> None:
    """Ingest submitted JSON documents as they arrive."""
    ingest.ingest_documents(spark, _build_feed(args), args.target).awaitTermination()


@_register_command("stream-requests", "--index", *FEED_OPTIONS)
def _stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Serve search requests as they arrive."""
    search.serve_requests(
        spark, _build_feed(args), args.index, args.target
    ).awaitTermination()


@_register_command("stream-alerts", "--requests", "--stop-words", *FEED_OPTIONS)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Generate an alert for each incoming document that matches a saved search."""
    saved_searches = read_parquet(spark, args.requests, "search_requests")
    analyzer = Analyzer.from_stop_words(_load_stop_words(spark, args))
    search.generate_alerts(
        spark, _build_feed(args), saved_searches, analyzer, args.target
    ).awaitTermination()


@_register_command("stream-queue", *SOURCE_OPTIONS, *FEED_OPTIONS)
def _stream_queue(spark: SparkSession, args: Namespace) -> None:
    """Maintain a queue with one pending refresh per film affected by change notifications."""
    notices.queue_refreshes(
        spark, _build_feed(args), _build_source(args), args.target
    ).awaitTermination()


@_register_command("stream-lag", *FEED_OPTIONS)
def _stream_lag(spark: SparkSession, args: Namespace) -> None:
    """Track hourly volume and lag metrics for change notifications."""
    notices.monitor_lag(spark, _build_feed(args), args.target).awaitTermination()


@_register_command("stream-bursts", *FEED_OPTIONS)
def _stream_bursts(spark: SparkSession, args: Namespace) -> None:
    """Sessionize change notifications into per-row edit bursts."""
    notices.track_edit_bursts(spark, _build_feed(args), args.target).awaitTermination()


@_register_command("query", "name", "--data-dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query against a directory of tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments. Call ``args.run(spark, args)`` on the result to execute the subcommand."""
    parser = argparse.ArgumentParser(prog="cinefold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main() -> None:
    """Run the command given on the command line."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cinefold").setLevel(logging.INFO)
    try:
        with build_session() as spark:
            args.run(spark, args)
    except KeyboardInterrupt:
        raise SystemExit(
            "Interrupted. Stored tables are as their last commit left them."
        ) from None
