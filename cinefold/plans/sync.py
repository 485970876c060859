"""Incremental sync: detect changes, rebuild and upsert the affected documents, then advance the watermarks.

Only three ``modified`` columns are tracked, so the sync misses deletes, link table changes and writes that become
visible after the watermark has passed them. :func:`cinefold.plans.rebuild.repair_collection` reconciles those.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators.changes import get_pending_refreshes, materialize_changes
from cinefold.operators.denormalize import build_documents_for_films
from cinefold.operators.pushdown import prune_catalog_for_edits
from cinefold.schemas import WATCHED_TABLES
from cinefold.sources.catalog import Catalog, CatalogSource
from cinefold.sources.collection import DOCUMENTS, open_collection
from cinefold.sources.marks import START_DATE, Watermarks, WatermarkStore, from_micros
from cinefold.sources.scratch import materialize, scratch_scope
from cinefold.sources.store import Store

log = logging.getLogger(__name__)


class SyncCycle(NamedTuple):
    """The result of polling the catalog once.

    ``refreshes`` is the output of :func:`~cinefold.operators.changes.get_pending_refreshes`; ``films`` is its row count.
    ``documents`` holds those films' documents, and ``marks`` holds the watermarks to save once they are stored.
    """

    refreshes: DataFrame
    films: int
    documents: DataFrame
    marks: Watermarks


def detect_changes(
    catalog: Catalog, watermarks: Watermarks, sources: Sequence[str] = WATCHED_TABLES
) -> SyncCycle:
    """Find the films affected by changes to the ``sources`` tables."""
    changes = materialize_changes(
        catalog, {source: watermarks[source] for source in sources}
    )
    catalog = prune_catalog_for_edits(catalog, changes)
    refreshes = materialize(get_pending_refreshes(catalog, changes))
    film_count, *max_micros = refreshes.agg(
        F.count("*"), *(F.max(F.unix_micros(source)) for source in sources)
    ).first()
    new_watermarks = {
        source: from_micros(micros)
        for source, micros in zip(sources, max_micros, strict=True)
        if micros is not None
    }
    return SyncCycle(
        refreshes,
        film_count,
        build_documents_for_films(catalog, refreshes),
        watermarks | new_watermarks,
    )


@dataclass(frozen=True)
class SyncJob:
    """Keeps the collection at ``target`` in sync with ``source``, persisting its watermarks at ``state``."""

    spark: SparkSession
    source: CatalogSource
    target: str
    state: str
    start_date: datetime = START_DATE

    @property
    def marks(self) -> WatermarkStore:
        """The watermark store. Tables without a saved watermark default to the start date."""
        return WatermarkStore(Store(self.spark, self.state), self.start_date)

    @property
    def collection(self) -> Store:
        """The store that holds the documents."""
        return Store(self.spark, self.target)

    def store_documents(self, sources: Sequence[str] = WATCHED_TABLES) -> SyncCycle:
        """Rebuild, validate and upsert the affected documents. This first phase of a cycle is idempotent."""
        cycle = detect_changes(self.source.read(self.spark), self.marks.load(), sources)
        collection = open_collection(self.spark, self.target)
        if cycle.films:
            collection.commit(DOCUMENTS.upsert(cycle.documents))
        return cycle

    def run_cycle(self, sources: Sequence[str] = WATCHED_TABLES) -> SyncCycle:
        """Store the affected documents, then save the watermarks. Nothing is written if there are no changes.

        If the job stops between the two writes, the next cycle reprocesses the changes (at-least-once delivery).
        """
        cycle = self.store_documents(sources)
        if cycle.films:
            self.marks.save(cycle.marks)
        log.info("Refreshed %d documents in %s", cycle.films, self.target)
        return cycle

    def poll(
        self, max_cycles: int | None = None, pause_seconds: float = 1.0
    ) -> Iterator[int]:
        """Run sync cycles, indefinitely by default, yielding the number of films refreshed by each.

        Every cycle reloads the watermarks and the catalog.
        """
        for cycle_idx in islice(count(), max_cycles):
            if cycle_idx:
                time.sleep(pause_seconds)
            with scratch_scope(self.spark):
                film_count = self.run_cycle().films
            yield film_count
