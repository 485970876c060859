"""Build, open and incrementally update the persisted search index.

Each postings file covers one field for a subset of documents and is sorted by term. Postings therefore need no shuffle,
frequent terms are spread across all files, and a search prunes the partitions of other fields and skips most of each
file using Parquet statistics.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import Analyzer
from cinefold.operators.counters import apply_count_deltas
from cinefold.operators.indexing import (
    SearchIndex,
    build_postings,
    field_totals,
    term_statistics,
)
from cinefold.operators.pushdown import filter_by_keys
from cinefold.schemas import INT, LONG, STRING, TABLE_SCHEMAS, struct_of
from cinefold.session import run_concurrently
from cinefold.sources import files
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.scratch import materialize
from cinefold.sources.store import (
    DELETED,
    VERSION,
    Batch,
    Snapshot,
    Store,
    Table,
    Transaction,
)
from cinefold.sources.tables import repartition_by_size

# Approximate number of documents per task, small enough to sort their postings in memory.
DOCUMENTS_PER_TASK = 20_000

POSTINGS = Table(
    "postings",
    struct_of(field=STRING, term=STRING, id=STRING, child=INT, tf=LONG, dl=LONG),
    key=("id",),
    sort_by=("term",),
    partition_by=("field",),
    key_rows="field = 'id' OR field IS NULL",
)
TERMS = Table(
    "terms",
    struct_of(field=STRING, term=STRING, df=LONG, total_tf=LONG),
    ("field", "term"),
    sort_by=("field", "term"),
)
FIELDS = Table(
    "fields", struct_of(field=STRING, units=LONG, total_terms=LONG), ("field",)
)
STOP_WORDS = Table("stop_words", TABLE_SCHEMAS["stop_words"], ("word",))


class PostingsDelta(NamedTuple):
    """The postings removed (``old``) and added (``new``) by an index update."""

    old: DataFrame
    new: DataFrame


def open_index(snapshot: Snapshot) -> SearchIndex:
    """Open the index in a store snapshot, using the analyzer it was built with."""
    if not snapshot.has(POSTINGS):
        raise FileNotFoundError(f"There is no search index at {snapshot.store.path}")
    analyzer = Analyzer.from_stop_words(snapshot.read(STOP_WORDS))
    postings, terms, fields = map(snapshot.read, (POSTINGS, TERMS, FIELDS))
    return SearchIndex(
        analyzer, postings, terms, fields, _get_document_ids(postings), is_stored=True
    )


def _get_document_ids(postings: DataFrame) -> DataFrame:
    return postings.filter(F.col("field") == "id").select("id")


def _build_postings_for_write(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    partitioned = repartition_by_size(
        documents, documents.count(), DOCUMENTS_PER_TASK, "id"
    )
    return build_postings(partitioned, analyzer, is_spread=partitioned is not documents)


def write_index(
    transaction: Transaction, documents: DataFrame, stop_words: DataFrame
) -> PostingsDelta:
    """Overwrite the entire index with one built from ``documents``."""
    old_postings = transaction.read(POSTINGS)
    postings = _build_postings_for_write(
        documents, Analyzer.from_stop_words(stop_words)
    )
    transaction.write(POSTINGS.replace(postings), STOP_WORDS.replace(stop_words))
    new_postings = transaction.read(POSTINGS)
    transaction.write(
        TERMS.replace(term_statistics(new_postings)),
        FIELDS.replace(field_totals(new_postings)),
    )
    return PostingsDelta(old_postings, new_postings)


def reindex(
    transaction: Transaction,
    documents: DataFrame,
    indexed_documents: DataFrame | None,
    deleted: DataFrame | None = None,
) -> PostingsDelta:
    """Upsert the postings of ``documents``, remove those of ``deleted`` ids, and update the statistics.

    Only those documents are analyzed, and only the statistics of their terms are rewritten. Their old postings are
    derived from ``indexed_documents``, the collection as last indexed. If that is None, all postings are scanned.
    """
    ids = (
        documents.select("id")
        if deleted is None
        else documents.select("id").union(deleted.select("id"))
    )
    analyzer = Analyzer.from_stop_words(transaction.read(STOP_WORDS))
    if indexed_documents is None:
        old_postings = materialize(filter_by_keys(transaction.read(POSTINGS), ids))
    else:
        old_postings = materialize(
            build_postings(
                materialize(filter_by_keys(indexed_documents, ids)), analyzer
            )
        )
    transaction.write(
        POSTINGS.upsert(
            _build_postings_for_write(documents, analyzer), deleting=deleted
        )
    )
    new_postings = transaction.upserted(POSTINGS)

    def update_statistics(table: Table) -> None:
        aggregate = term_statistics if table is TERMS else field_totals
        transaction.write(
            table.upsert_counts(
                apply_count_deltas(
                    transaction.read(table),
                    table.key,
                    aggregate(new_postings),
                    aggregate(old_postings),
                )
            )
        )

    run_concurrently(transaction.spark, update_statistics, (TERMS, FIELDS))
    return PostingsDelta(old_postings, new_postings)


def build_index(documents: DataFrame, stop_words: DataFrame, target: str) -> Snapshot:
    """Build an index of ``documents`` at ``target``. Searches see the previous index until this one is committed."""
    with Store(documents.sparkSession, target).transaction() as transaction:
        write_index(transaction, documents, stop_words)
    return transaction.draft


def sync_index(collection: Store, stop_words: DataFrame, target: str) -> PostingsDelta:
    """Sync the index at ``target`` with the collection's latest version.

    The index tracks the last version it indexed and processes only the documents written or deleted since.
    It is fully rebuilt on the first run, after the collection is overwritten, and when the stop words change.
    Compacting the collection does not trigger reindexing.
    """
    spark = collection.spark
    index_store = Store(spark, target)
    current_snapshot = collection.snapshot()
    if not current_snapshot.has(DOCUMENTS):
        raise FileNotFoundError(f"There is no document collection at {collection.path}")
    batch = Batch(files.qualify_path(spark, collection.path), current_snapshot.version)
    index_snapshot = index_store.snapshot()
    indexed_version = index_snapshot.progress.get(batch.feed, 0)
    needs_rebuild = (
        indexed_version == 0
        or current_snapshot.rewritten_after(DOCUMENTS, indexed_version)
        or open_index(index_snapshot).analyzer != Analyzer.from_stop_words(stop_words)
    )
    empty_delta = PostingsDelta(*[index_snapshot.read(POSTINGS).limit(0)] * 2)
    if not needs_rebuild and index_snapshot.has_applied(batch):
        return empty_delta
    with index_store.transaction(batch) as transaction:
        if needs_rebuild:
            return write_index(
                transaction, current_snapshot.read(DOCUMENTS), stop_words
            )
        if current_snapshot.compacted_after(DOCUMENTS, indexed_version):
            versioned_documents = current_snapshot.read_with_versions(DOCUMENTS)
            upserted = versioned_documents.filter(F.col(VERSION) > indexed_version)
            deleted = materialize(
                _get_document_ids(index_snapshot.read(POSTINGS)).join(
                    versioned_documents, "id", "left_anti"
                )
            )
        elif (
            changes := current_snapshot.changes(DOCUMENTS, after=indexed_version)
        ).isEmpty():
            return empty_delta
        else:
            upserted, deleted = changes.filter(~F.col(DELETED)), changes.filter(DELETED)
        previous_snapshot = collection.snapshot(indexed_version)
        is_retained = all(
            files.exists(spark, folder) for folder in previous_snapshot.folders()
        )
        return reindex(
            transaction,
            upserted,
            previous_snapshot.read(DOCUMENTS) if is_retained else None,
            deleted,
        )
