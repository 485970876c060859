"""Streaming jobs that sync film documents from catalog change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefold.operators.catalog_edits import (
    EDIT_ORDER_COLUMNS,
    LINK_KEY_COLUMNS,
    get_deleted_rows,
    get_link_edits,
    get_latest_unapplied_link_edits,
    apply_link_edits,
)
from cinefold.operators.changes import get_affected_film_ids
from cinefold.operators.denormalize import (
    build_documents_for_films,
    build_film_documents,
)
from cinefold.operators.pushdown import prune_catalog_for_edits, filter_by_keys
from cinefold.operators.updates import (
    WRITE_ORDER,
    filter_newer_writes,
    project_table_rows,
)
from cinefold.schemas import LONG, STRING, TIMESTAMP, struct_of
from cinefold.session import run_concurrently
from cinefold.sources.catalog import LINK_REPLICAS, REPLICAS, Catalog, CatalogSource
from cinefold.sources.collection import DOCUMENTS, open_collection
from cinefold.sources.scratch import materialize
from cinefold.sources.store import Store, Table, Transaction
from cinefold.streaming.feed import Feed

LAST_WRITES = Table(
    "last_writes",
    struct_of(source=STRING, id=STRING, committed_at=TIMESTAMP, update_id=LONG),
    ("source", "id"),
    sort_by=("id",),
)
LAST_LINK_EDITS = Table(
    "last_link_edits",
    struct_of(
        **dict.fromkeys(LINK_KEY_COLUMNS, STRING), committed_at=TIMESTAMP, edit_id=LONG
    ),
    LINK_KEY_COLUMNS,
    sort_by=("id",),
)


def _rebuild_affected_documents(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Rebuild the documents of all films affected by the changed rows."""
    catalog = prune_catalog_for_edits(catalog, changes)
    return build_documents_for_films(
        catalog, materialize(get_affected_film_ids(changes, catalog))
    )


def sync_from_notices(
    spark: SparkSession, feed: Feed, source: CatalogSource, target: str
) -> StreamingQuery:
    """Rebuild every film affected by a change notice, using the catalog's state when the notice arrives.

    Unlike polling, this does not rely on timestamps, so late notices are handled the same as on-time ones.
    """

    def refresh_documents(transaction: Transaction, notices: DataFrame) -> None:
        transaction.write(
            DOCUMENTS.upsert(_rebuild_affected_documents(source.read(spark), notices))
        )

    notices = feed.read(spark, "change_notices").select("source", "id")
    return feed.start(notices, open_collection(spark, target), refresh_documents)


def sync_from_row_updates(
    spark: SparkSession, feed: Feed, source: CatalogSource, target: str
) -> StreamingQuery:
    """Sync the film, genre and person replicas, and all documents, from a feed of row updates.

    The first run bootstraps the store from ``source``. Link tables are always read from ``source``. An update older
    than the last one applied to its row is ignored.
    """
    store = Store(spark, target)
    if not store.snapshot().has(REPLICAS["film_work"]):
        initial_catalog = source.read(spark)
        replica_writes = (
            table.replace(initial_catalog.table(name))
            for name, table in REPLICAS.items()
        )
        store.commit(
            DOCUMENTS.replace(build_film_documents(initial_catalog)), *replica_writes
        )

    def apply_updates(transaction: Transaction, updates: DataFrame) -> None:
        applied_writes = filter_by_keys(
            transaction.read(LAST_WRITES), updates.select(*LAST_WRITES.key)
        )
        new_writes = materialize(filter_newer_writes(updates, applied_writes))
        transaction.write(
            LAST_WRITES.upsert(new_writes.select(*LAST_WRITES.key, *WRITE_ORDER)),
            *(
                table.upsert(project_table_rows(new_writes, name))
                for name, table in REPLICAS.items()
            ),
        )
        catalog = source.read(spark)._replace(
            **{name: transaction.read(table) for name, table in REPLICAS.items()}
        )
        transaction.write(
            DOCUMENTS.upsert(_rebuild_affected_documents(catalog, new_writes))
        )

    return feed.start(feed.read(spark, "row_updates"), store, apply_updates)


def sync_from_edits(
    spark: SparkSession, feed: Feed, source: CatalogSource, target: str
) -> StreamingQuery:
    """Sync documents from a feed of row deletes and link edits, which polling cannot detect.

    The first run replicates the five tables from ``source`` into the collection's store, and edits are applied to
    those replicas. Deleting a film deletes its document. A film is rebuilt if one of its links is edited, or one of
    its genres or people is deleted. An edit older than the last one applied to its link is ignored.
    """
    store = open_collection(spark, target)
    replicas = REPLICAS | LINK_REPLICAS
    if missing_names := [
        name for name, table in replicas.items() if not store.snapshot().has(table)
    ]:
        source_tables = zip(
            missing_names, source.read_tables(spark, *missing_names), strict=True
        )
        store.commit(*(replicas[name].replace(df) for name, df in source_tables))

    def apply_edits(transaction: Transaction, edits: DataFrame) -> None:
        deleted_rows = get_deleted_rows(edits)
        latest_link_edits = materialize(
            get_latest_unapplied_link_edits(
                get_link_edits(edits), transaction.read(LAST_LINK_EDITS)
            )
        )

        def update_replica(name: str) -> None:
            replica_df = transaction.read(replicas[name])
            if name in LINK_REPLICAS:
                edited_pairs, upserts = apply_link_edits(
                    replica_df, latest_link_edits, name
                )
                upserts = materialize(upserts)
                deletes = edited_pairs.join(upserts, edited_pairs.columns, "left_anti")
            else:
                upserts = replica_df.limit(0)
                deletes = deleted_rows.filter(F.col("source") == name)
            transaction.write(replicas[name].upsert(upserts, deleting=deletes))

        run_concurrently(spark, update_replica, replicas)
        catalog = Catalog(
            **{name: transaction.read(table) for name, table in replicas.items()}
        )
        documents = _rebuild_affected_documents(
            catalog,
            deleted_rows.union(latest_link_edits.select(F.lit("film_work"), "id")),
        )
        transaction.write(
            DOCUMENTS.upsert(
                documents, deleting=deleted_rows.filter(F.col("source") == "film_work")
            ),
            LAST_LINK_EDITS.upsert(
                latest_link_edits.select(*LINK_KEY_COLUMNS, *EDIT_ORDER_COLUMNS)
            ),
        )

    return feed.start(feed.read(spark, "catalog_edits"), store, apply_edits)
