"""Streaming search: run incoming requests against stored documents, and match incoming documents to saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from cinefold.functions.text import Analyzer
from cinefold.operators import submissions
from cinefold.operators.pages import build_responses
from cinefold.operators.search import percolate_submissions, analyze_requests
from cinefold.plans.answer import RESPONSES
from cinefold.plans.index import open_index
from cinefold.schemas import LONG, STRING, struct_of
from cinefold.sources.store import Store, Table, Transaction
from cinefold.streaming.feed import Feed

ALERTS = Table(
    "alerts",
    struct_of(
        request_id=LONG, submission_id=LONG, id=STRING, matched_terms=ArrayType(STRING)
    ),
    ("request_id", "submission_id"),
)


def serve_requests(
    spark: SparkSession, feed: Feed, index_path: str, target: str
) -> StreamingQuery:
    """Append one row to ``RESPONSES`` per incoming request, using the latest snapshot of the stored index."""

    def append_responses(transaction: Transaction, requests: DataFrame) -> None:
        index = open_index(Store(spark, index_path).snapshot())
        transaction.write(
            RESPONSES.append(
                build_responses(index, analyze_requests(requests, index.analyzer))
            )
        )

    return feed.start(
        feed.read_once(spark, "search_requests", "request_id"),
        Store(spark, target),
        append_responses,
    )


def generate_alerts(
    spark: SparkSession,
    feed: Feed,
    saved_searches: DataFrame,
    analyzer: Analyzer,
    target: str,
) -> StreamingQuery:
    """Append one row to ``ALERTS`` per matching pair of accepted submission and saved ``match`` request."""
    match_requests = analyze_requests(saved_searches.filter("kind = 'match'"), analyzer)

    def append_alerts(transaction: Transaction, checked_submissions: DataFrame) -> None:
        transaction.write(
            ALERTS.append(
                percolate_submissions(
                    submissions.accepted(checked_submissions), match_requests, analyzer
                )
            )
        )

    checked_submissions = submissions.check_submissions(
        feed.read_once(spark, "raw_documents", "submission_id")
    )
    return feed.start(checked_submissions, Store(spark, target), append_alerts)
