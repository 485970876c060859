"""Load submitted JSON documents into the collection with strict schema validation.

Alongside the documents, the store keeps a ledger of accepted submissions, which prevents a stale version from
overwriting a newer one, and a quarantine table of rejected ones. Both are keyed by submission, so loads are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators import submissions
from cinefold.operators.pushdown import filter_by_keys
from cinefold.schemas import DOCUMENT_COLUMNS, LONG, STRING, struct_of
from cinefold.sources.collection import DOCUMENTS, open_collection
from cinefold.sources.scratch import materialize
from cinefold.sources.store import Snapshot, Table, Transaction

LEDGER = Table(
    "ledger",
    struct_of(id=STRING, submission_id=LONG),
    ("id", "submission_id"),
    sort_by=("id",),
)
QUARANTINE = Table(
    "quarantine",
    struct_of(
        submission_id=LONG, batch_id=LONG, errors=submissions.ERRORS, body=STRING
    ),
    ("submission_id",),
)


def store_submissions(
    transaction: Transaction, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Upsert each id's latest document unless a later one is stored, and return the documents that were written."""
    history = transaction.read(LEDGER)
    if transaction.draft.has(LEDGER):
        history = filter_by_keys(history, accepted.select("id"))
    last_stored = history.groupBy("id").agg(F.max("submission_id").alias("last_stored"))
    newer_versions = (
        submissions.latest_versions(accepted)
        .join(last_stored, "id", "left")
        .filter(
            F.col("last_stored").isNull()
            | (F.col("submission_id") > F.col("last_stored"))
        )
    )
    transaction.write(
        DOCUMENTS.upsert(newer_versions.select(*DOCUMENT_COLUMNS)),
        LEDGER.upsert(accepted.select(*LEDGER.key).distinct()),
        QUARANTINE.upsert(rejected),
    )
    return transaction.upserted(DOCUMENTS)


def load_submissions(raw_documents: DataFrame, target: str) -> Snapshot:
    """Load submissions that pass schema validation into the collection at ``target``, and quarantine the rest."""
    validation_results = materialize(submissions.check_submissions(raw_documents))
    with open_collection(
        raw_documents.sparkSession, target
    ).transaction() as transaction:
        store_submissions(
            transaction,
            submissions.accepted(validation_results),
            submissions.rejected(validation_results),
        )
    return transaction.draft


def load_batches(raw_documents: DataFrame, target: str) -> DataFrame:
    """Load like :func:`load_submissions`, but skip any batch containing a type error. Return a report per batch."""
    validation_results = materialize(submissions.check_submissions(raw_documents))
    accepted = submissions.accepted(submissions.in_sound_batches(validation_results))
    with open_collection(
        raw_documents.sparkSession, target
    ).transaction() as transaction:
        store_submissions(
            transaction, accepted, submissions.rejected(validation_results)
        )
    return submissions.batch_report(
        validation_results, get_submission_history(transaction.draft)
    )


def get_submission_history(snapshot: Snapshot) -> DataFrame:
    """Return the current ``submission_id`` and the number of accepted ``versions`` for each loaded id."""
    ledger_by_id = snapshot.read(LEDGER).groupBy("id")
    return ledger_by_id.agg(
        F.max("submission_id").alias("submission_id"), F.count("*").alias("versions")
    )
