"""Merge-on-read upserts on plain Parquet, which has no ``MERGE``.

Every write goes to a new folder, and a versioned manifest then lists the folders that make up each table::

    <store>/_manifests/2.json
    <store>/documents/v1-<unique>/    base rows
    <store>/documents/v2-<unique>/    changed rows, which supersede earlier rows with the same key

An upsert writes only the changed rows, regardless of table size, and a read is an anti-join and a union. To limit the
folder count, commits occasionally merge folders of similar size, so a row is rewritten about once per size tier.
Readers see the previous version until the manifest is published, so an interrupted job never exposes partial writes.
A store supports one writer at a time. This module never deletes committed data; retention jobs can use
:meth:`Snapshot.folders` to find the paths still in use.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from cinefold.schemas import LONG, struct_of
from cinefold.session import run_concurrently, clone_session
from cinefold.sources import files
from cinefold.sources.screens import should_use_bloom_filter, anti_join_keys
from cinefold.sources.tables import SchemaError, validate_schema

VERSION = "_version"
DELETED = "_deleted"

# Number of folders in a size tier that triggers a merge. Also the size ratio between consecutive tiers.
FOLDERS_PER_MERGE = 8

# Snappy barely compresses IDs, and a column that exceeds its dictionary page size falls back to plain encoding.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}
# Rows expand to many times their on-disk size during a sort, so tasks that rewrite them use small input splits.
SORT_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "64k",
}


class Batch(NamedTuple):
    """Identifies a batch within a feed. The store tracks the last applied batch for each feed."""

    feed: str
    number: int


class Write(NamedTuple):
    """A write operation on one table within a commit."""

    table: "Table"
    mode: Literal["replace", "append", "upsert", "compact"]
    rows: DataFrame


@dataclass(frozen=True)
class Table:
    """A stored table's name, fixed schema and key. Rows that share a key are replaced together.

    Each folder is partitioned by ``partition_by`` and each file sorted by ``sort_by``, enabling partition pruning and
    data skipping. For tables with many rows per key, ``key_rows`` is a predicate that matches at least one row per key
    and every tombstone, so that key-only scans can skip the remaining rows.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    key_rows: str = "true"

    @property
    def is_wide(self) -> bool:
        """Whether the table has enough non-key columns to benefit from a key-only join first."""
        return len(self.schema) > len(self.key) + 2

    def replace(self, df: DataFrame) -> Write:
        """Build a write that overwrites the table with ``df``."""
        return Write(self, "replace", self.checked(df))

    def append(self, df: DataFrame) -> Write:
        """Build a write that appends ``df``. Its keys must never have existed in the table."""
        return Write(self, "append", self.checked(df))

    def upsert(self, df: DataFrame, deleting: DataFrame | None = None) -> Write:
        """Build a write that upserts ``df`` and deletes the keys in ``deleting``. The key sets must be disjoint."""
        changes_df = self.checked(df).withColumn(DELETED, F.lit(False))
        if deleting is not None:
            tombstones_df = deleting.select(*self.key, F.lit(True).alias(DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return Write(self, "upsert", changes_df)

    def upsert_counts(self, df: DataFrame) -> Write:
        """Build an upsert for a table of counts, deleting keys whose counts are all zero."""
        counts = F.array(*(name for name in self.schema.names if name not in self.key))
        return Write(
            self,
            "upsert",
            self.checked(df).withColumn(DELETED, F.array_max(counts) == 0),
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Return ``df`` validated for writing. A schema mismatch raises immediately; a null key fails at write time."""
        validate_schema(df, self.schema, self.name)
        non_null_keys = {
            name: F.coalesce(name, F.raise_error(f"{self.name}: {name} is null")).alias(
                name
            )
            for name in self.key
        }
        return df.select(*(non_null_keys.get(name, name) for name in self.schema.names))


@dataclass(frozen=True)
class TableLayout:
    """A table's entry in a manifest. ``adopted`` paths are external to the store and are read as base rows.

    ``base_version`` is the last version that wrote new data to the base, and ``compacted_version`` is the last
    version that compacted the changes into it.
    """

    schema: str
    base_version: int = 0
    adopted: list[str] = field(default_factory=list)
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    compacted_version: int = 0

    @property
    def has_large_changes(self) -> bool:
        """Whether the set of changed keys may be too large to broadcast."""
        return should_use_bloom_filter(
            sum(self.sizes.get(folder, 0) for folder in self.changes)
        )

    def due_for_merging(self, folders: list[str]) -> list[str]:
        """Return the folders of one size tier that has reached the merge threshold, or an empty list."""
        folders_by_tier = defaultdict(list)
        for folder in folders:
            folders_by_tier[
                int(math.log(self.sizes.get(folder, 0) + 1, FOLDERS_PER_MERGE))
            ].append(folder)
        return next(
            (
                tier
                for tier in folders_by_tier.values()
                if len(tier) >= FOLDERS_PER_MERGE
            ),
            [],
        )


@dataclass(frozen=True)
class Snapshot:
    """A view of a store at one version, isolated from later commits."""

    store: "Store"
    version: int
    layouts: dict[str, TableLayout]
    progress: dict[str, int]

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self.read_with_versions(table).drop(VERSION)

    def read_with_versions(self, table: Table) -> DataFrame:
        """Read the table with a ``VERSION`` column holding the store version that last wrote each row."""
        layout = self.layout(table)
        base_df = self.base_rows(table, layout.adopted + self.paths(layout.base))
        if not layout.changes:
            return base_df
        changed_keys_df = (
            self.change_rows(table, layout.changes)
            .filter(table.key_rows)
            .select(*table.key)
            .distinct()
        )
        upserts_df = _drop_tombstones(self.changes(table))
        if not layout.has_large_changes:
            return upserts_df.unionByName(
                base_df.join(changed_keys_df, list(table.key), "left_anti")
            )
        base_keys_df = (
            base_df.filter(table.key_rows).select(*table.key) if table.is_wide else None
        )
        return upserts_df.unionByName(
            anti_join_keys(base_df, changed_keys_df, base_keys_df)
        )

    def changes(self, table: Table, after: int = 0) -> DataFrame:
        """Return the latest rows for each key upserted or deleted after a version, with ``VERSION`` and ``DELETED``."""
        folders = self.layout(table).changes
        changes_df = self.change_rows(table, folders).filter(F.col(VERSION) > after)
        if len(folders) <= 1 or self.version <= after + 1:
            return changes_df
        if not (table.is_wide and self.layout(table).has_large_changes):
            return _get_latest_per_key(changes_df, table)
        versions_df = changes_df.filter(table.key_rows).select(*table.key, VERSION)
        latest_df = versions_df.groupBy(*table.key).agg(F.max(VERSION).alias(VERSION))
        return anti_join_keys(
            changes_df,
            versions_df.join(latest_df, versions_df.columns, "left_anti"),
            versions_df,
        )

    def compacted_after(self, table: Table, version: int) -> bool:
        """Return whether writes after ``version`` have been compacted and are thus missing from :meth:`changes`."""
        return self.layout(table).compacted_version > version + 1

    def rewritten_after(self, table: Table, version: int) -> bool:
        """Return whether new base data was written after ``version``, making :meth:`changes` incomplete."""
        return self.layout(table).base_version > version

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.layouts

    def has_applied(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same feed, is already committed."""
        return self.progress.get(batch.feed, -1) >= batch.number

    def folders(self) -> list[str]:
        """Return every data path referenced by this version."""
        layouts = self.layouts.values()
        return [
            path
            for layout in layouts
            for path in layout.adopted + self.paths(layout.base + layout.changes)
        ]

    def layout(self, table: Table) -> TableLayout:
        """Return the table's layout. Raise :class:`SchemaError` if the stored and declared schemas differ."""
        expected_schema = table.schema.simpleString()
        layout = self.layouts.get(table.name, TableLayout(expected_schema))
        if layout.schema != expected_schema:
            raise SchemaError(
                f"{table.name} is stored as {layout.schema}, not {expected_schema}"
            )
        return layout

    def base_rows(self, table: Table, paths: list[str]) -> DataFrame:
        """Read base rows from ``paths``, with ``VERSION``. Only rewritten rows store their own version."""
        df = self._scan(struct_of(table.schema, **{VERSION: LONG}), paths)
        return df.withColumn(
            VERSION, F.coalesce(VERSION, F.lit(self.layout(table).base_version))
        )

    def change_rows(self, table: Table, folders: list[str]) -> DataFrame:
        """Read all rows from the given change folders, with ``DELETED`` and ``VERSION``."""
        return self._scan(
            struct_of(table.schema, **{DELETED: BooleanType(), VERSION: LONG}),
            self.paths(folders),
        )

    def paths(self, folders: list[str]) -> list[str]:
        """Resolve a layout's relative folder names against the store path."""
        return [f"{self.store.path}/{folder}" for folder in folders]

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        # This option allows several separately partitioned folders to be read as one table.
        reader = self.store.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", "true"
        )
        df = reader.parquet(*paths).select(*schema.names)
        return df if paths else df.limit(0)


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col(DELETED)).drop(DELETED)


def _get_latest_per_key(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest rows for each key. Unlike a window, a join allows predicate pushdown on any column."""
    latest_df = (
        changes_df.filter(table.key_rows)
        .groupBy(*table.key)
        .agg(F.max(VERSION).alias(VERSION))
    )
    return changes_df.join(latest_df, [*table.key, VERSION], "left_semi").select(
        *changes_df.columns
    )


class Transaction:
    """A set of writes committed atomically. Reads within the transaction see its uncommitted writes."""

    def __init__(self, base: Snapshot):
        self.spark = base.store.spark
        self.draft = Snapshot(
            base.store, base.version + 1, dict(base.layouts), dict(base.progress)
        )
        self._folders: list[files.OwnedFolder] = []

    def read(self, table: Table) -> DataFrame:
        """Read the table, including the writes made so far. Later writes do not affect the result."""
        return self.draft.read(table)

    def upserted(self, table: Table) -> DataFrame:
        """Return the rows inserted or replaced by this transaction, read back from storage."""
        previous_version = self.draft.version - 1
        if self.draft.rewritten_after(table, previous_version):
            return self.read(table)
        return _drop_tombstones(self.draft.changes(table, after=previous_version)).drop(
            VERSION
        )

    def write(self, *writes: Write) -> None:
        """Execute the writes concurrently. Each table may be written only once per transaction."""
        run_concurrently(self.spark, self._write, writes)

    def discard(self) -> None:
        """Delete the folders created by this transaction."""
        for folder in self._folders:
            folder.discard()

    def _write(self, write: Write) -> None:
        table, mode, df = write
        old_layout = self.draft.layout(table)
        version = self.draft.version
        if mode == "upsert" and not (
            old_layout.adopted or old_layout.base or old_layout.changes
        ):
            # The initial load is the bulk of a table. Store it as base rows so that later upserts never rewrite it.
            mode, df = "replace", _drop_tombstones(df)
        if mode == "upsert":
            new_layout = old_layout
            df = df.withColumn(VERSION, F.lit(version).cast(LONG))
        elif mode == "append":
            new_layout = replace(old_layout, base_version=version)
        elif mode == "compact":
            new_layout = TableLayout(
                old_layout.schema, old_layout.base_version, compacted_version=version
            )
        else:
            new_layout = TableLayout(old_layout.schema, version)
        self.draft.layouts[table.name] = new_layout
        layer = "changes" if mode == "upsert" else "base"
        new_layout = self._add_folder(table, layer, df, replacing=[])
        while folders_to_merge := new_layout.due_for_merging(
            getattr(new_layout, layer)
        ):
            if layer == "changes":
                merged_df = _get_latest_per_key(
                    self.draft.change_rows(table, folders_to_merge), table
                )
            else:
                merged_df = self.draft.base_rows(
                    table, self.draft.paths(folders_to_merge)
                )
            new_layout = self._add_folder(
                table, layer, merged_df.hint("rebalance"), replacing=folders_to_merge
            )

    def _add_folder(
        self, table: Table, layer: str, df: DataFrame, replacing: list[str]
    ) -> TableLayout:
        """Write ``df`` to a new folder and register it under ``base`` or ``changes`` in place of ``replacing``."""
        folder = files.OwnedFolder(
            self.spark,
            f"{self.draft.store.path}/{table.name}",
            f"v{self.draft.version}",
        )
        self._folders.append(folder)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        df.write.options(**PARQUET_OPTIONS).parquet(
            folder.path, partitionBy=list(table.partition_by) or None
        )
        old = self.draft.layout(table)
        name = f"{table.name}/{folder.name}"
        retained = [path for path in getattr(old, layer) if path not in replacing]
        sizes = {
            path: size for path, size in old.sizes.items() if path not in replacing
        }
        self.draft.layouts[table.name] = replace(
            old, **{layer: [*retained, name]}, sizes=sizes | {name: folder.size()}
        )
        return self.draft.layouts[table.name]


@dataclass(frozen=True)
class Store:
    """A folder of Parquet tables with atomic multi-table commits."""

    spark: SparkSession
    path: str

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest. Version 0 is the empty store."""
        manifest_log = files.ManifestLog(self.spark, self.path)
        version = manifest_log.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = manifest_log.read(version)
        layouts = {
            name: TableLayout(**layout) for name, layout in manifest["tables"].items()
        }
        return Snapshot(self, version, layouts, manifest["progress"])

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self, batch: Batch | None = None) -> Iterator[Transaction]:
        """Commit the block's writes as the next version and record ``batch`` as applied, or roll back if it raises."""
        transaction = Transaction(self.snapshot())
        try:
            yield transaction
        except Exception:
            transaction.discard()
            raise
        draft = transaction.draft
        manifest = {
            "tables": {name: asdict(layout) for name, layout in draft.layouts.items()},
            "progress": draft.progress | ({batch.feed: batch.number} if batch else {}),
        }
        files.ManifestLog(self.spark, self.path).publish(draft.version, manifest)

    def commit(self, *writes: Write) -> Snapshot:
        """Apply the writes atomically and return the new snapshot."""
        with self.transaction() as transaction:
            transaction.write(*writes)
        return transaction.draft

    def create_if_absent(self, table: Table, starting_from: str | None = None) -> None:
        """Register the table and its schema if the table does not already exist.

        ``starting_from`` is a path to existing Parquet data that seeds the table. It is read in place, never modified.
        """
        if self.snapshot().has(table):
            return
        external_paths = []
        if starting_from is not None:
            validate_schema(
                self.spark.read.parquet(starting_from), table.schema, table.name
            )
            external_paths = [files.qualify_path(self.spark, starting_from)]
        with self.transaction() as transaction:
            draft = transaction.draft
            draft.layouts[table.name] = TableLayout(
                table.schema.simpleString(), draft.version, external_paths
            )

    def compact(self, table: Table) -> Snapshot:
        """Compact a table into one folder to speed up reads once its changes are large. Row versions are preserved."""
        reader = (
            replace(self, spark=clone_session(self.spark, SORT_SPLIT_SETTINGS))
            if table.sort_by
            else self
        )
        return self.commit(
            Write(table, "compact", reader.snapshot().read_with_versions(table))
        )
