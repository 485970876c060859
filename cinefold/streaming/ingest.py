"""Ingest a stream of submitted documents and maintain their derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinefold.operators import submissions
from cinefold.operators.browse import genre_counts
from cinefold.operators.counters import apply_count_deltas
from cinefold.operators.pushdown import filter_by_keys
from cinefold.plans.index import POSTINGS, reindex, write_index
from cinefold.plans.load import store_submissions
from cinefold.schemas import LONG, STRING, struct_of
from cinefold.sources.collection import DOCUMENTS, open_collection
from cinefold.sources.store import Store, Table, Transaction
from cinefold.streaming.feed import Feed

GENRE_COUNTS = Table(
    "genre_counts", struct_of(genre=STRING, doc_count=LONG), ("genre",)
)


def attach_index(collection: Store, stop_words: DataFrame) -> None:
    """Build an index in the collection's store if none exists. :func:`ingest_documents` then maintains it."""
    if not collection.snapshot().has(POSTINGS):
        with collection.transaction() as transaction:
            write_index(transaction, transaction.read(DOCUMENTS), stop_words)


def attach_genre_counts(collection: Store) -> None:
    """Create the per-genre document counts if they do not exist. :func:`ingest_documents` then maintains them."""
    if not collection.snapshot().has(GENRE_COUNTS):
        collection.commit(
            GENRE_COUNTS.replace(genre_counts(collection.read(DOCUMENTS)))
        )


def _load_batch(transaction: Transaction, checked_submissions: DataFrame) -> None:
    previous_docs = transaction.read(DOCUMENTS)
    upserted_docs = store_submissions(
        transaction,
        submissions.accepted(checked_submissions),
        submissions.rejected(checked_submissions),
    )
    if transaction.draft.has(POSTINGS):
        reindex(transaction, upserted_docs, previous_docs)
    if transaction.draft.has(GENRE_COUNTS):
        replaced_docs = filter_by_keys(previous_docs, upserted_docs.select("id"))
        counts = apply_count_deltas(
            transaction.read(GENRE_COUNTS),
            ["genre"],
            genre_counts(upserted_docs),
            genre_counts(replaced_docs),
        )
        transaction.write(GENRE_COUNTS.upsert_counts(counts))


def ingest_documents(spark: SparkSession, feed: Feed, target: str) -> StreamingQuery:
    """Upsert the latest valid version of each document into ``target`` and quarantine rejected submissions.

    Any attached index or genre counts are updated in the same commit as the documents, but reflect only this job's
    writes. If the collection has other writers, index it with :func:`~cinefold.plans.index.sync_index`.
    """
    checked_submissions = submissions.check_submissions(
        feed.read(spark, "raw_documents")
    )
    return feed.start(checked_submissions, open_collection(spark, target), _load_batch)
