"""Tests for the table store, schema validation, catalog sources, bulk exports and scratch storage."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from cinefold.plans.rebuild import snapshot_catalog
from cinefold.schemas import CATALOG_TABLES, DOCUMENT_COLUMNS, LONG, STRING, struct_of
from cinefold.sources import bulk, files, scratch, store
from cinefold.sources.catalog import (
    FileSource,
    JdbcSource,
    build_uuid_partition_predicates,
)
from cinefold.sources.store import DELETED, VERSION, Batch, Store, Table
from cinefold.sources.tables import (
    SchemaError,
    conform_to_schema,
    create_literal_df,
    read_table,
)
from tests.support import assert_same_rows, index_by_id, collect_records

COUNTS = Table("counts", struct_of(id=STRING, n=LONG), ("id",))


@pytest.fixture
def counts(spark):
    return lambda **values: create_literal_df(
        spark, [{"id": key, "n": n} for key, n in values.items()], COUNTS.schema
    )


@pytest.fixture
def tables(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


def read_counts(snapshot):
    return {key: row["n"] for key, row in index_by_id(snapshot.read(COUNTS)).items()}


def test_upserts_and_deletes_survive_merge_and_compaction(tables, counts, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr(files.OwnedFolder, "size", lambda _: 1000)
    first = tables.commit(COUNTS.replace(counts(a=1, b=1, c=1, d=1)))
    tables.commit(COUNTS.upsert(counts(a=2, e=2), deleting=counts(b=0, c=0)))
    assert read_counts(tables.commit(COUNTS.upsert(counts(a=3, b=3)))) == {
        "a": 3,
        "b": 3,
        "d": 1,
        "e": 2,
    }

    merged = tables.commit(COUNTS.upsert_counts(counts(a=4, e=0)))
    assert len(merged.folders()) == 2
    assert {
        row["id"]: row[DELETED]
        for row in collect_records(merged.changes(COUNTS, after=3))
    } == {"a": False, "e": True}
    assert (
        read_counts(merged)
        == read_counts(tables.compact(COUNTS))
        == {"a": 4, "b": 3, "d": 1}
    )
    assert read_counts(tables.snapshot(first.version)) == dict.fromkeys("abcd", 1)


def test_initial_upsert_is_not_rewritten_by_later_upserts(tables, counts, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    (initial_folder,) = tables.commit(
        COUNTS.upsert(counts(a=1, b=1), deleting=counts(c=0))
    ).folders()
    tables.commit(COUNTS.upsert(counts(a=2)))
    assert initial_folder in tables.commit(COUNTS.upsert(counts(a=3))).folders()
    assert read_counts(tables) == {"a": 3, "b": 1}


def test_small_commits_are_merged_without_rewriting_large_commit(spark, tables, counts):
    log_table = Table("log", COUNTS.schema, COUNTS.key)
    large_df = spark.range(100_000).selectExpr("string(id) AS id", "id AS n")
    tables.commit(COUNTS.replace(counts(a=1)))
    large_commit_folders = set(
        tables.commit(COUNTS.upsert(large_df), log_table.append(large_df)).folders()
    )
    for i in range(40):
        small_df = counts(**{f"new {i}": i})
        latest = tables.commit(COUNTS.upsert(small_df), log_table.append(small_df))
        assert (
            large_commit_folders <= set(latest.folders())
            and len(latest.folders()) <= 25
        )
    assert (latest.read(COUNTS).count(), latest.read(log_table).count()) == (
        100_041,
        100_040,
    )


def test_compaction_preserves_row_versions(tables, counts):
    tables.commit(COUNTS.replace(counts(a=1, b=1)))
    tables.commit(COUNTS.upsert(counts(b=2)))
    compacted = tables.compact(COUNTS)
    assert {
        key: row[VERSION]
        for key, row in index_by_id(compacted.read_with_versions(COUNTS)).items()
    } == {"a": 1, "b": 2}
    assert not compacted.rewritten_after(COUNTS, 1)


def test_failed_transaction_rolls_back(spark, tables, counts, tmp_path):
    tables.commit(COUNTS.replace(counts(a=1)))
    files_before = sorted(tmp_path.rglob("*.*"))
    other_table = Table("other", COUNTS.schema, COUNTS.key)
    with pytest.raises(Exception, match="id is null"), tables.transaction(
        Batch("feed", 0)
    ) as transaction:
        transaction.write(COUNTS.upsert(counts(a=2)))
        transaction.write(
            other_table.replace(
                spark.range(1).selectExpr("nullif(string(id), '0') AS id", "id AS n")
            )
        )
    assert read_counts(tables) == {"a": 1}
    assert not tables.snapshot().has_applied(Batch("feed", 0))
    assert sorted(tmp_path.rglob("*.*")) == files_before


def test_external_seed_data_is_not_modified(spark, tables, counts, tmp_path):
    counts(a=1, b=1).write.parquet(f"{tmp_path}/given")
    tables.create_if_absent(COUNTS, starting_from=f"{tmp_path}/given")
    tables.commit(COUNTS.upsert(counts(a=2)))
    tables.create_if_absent(COUNTS)
    assert read_counts(tables.compact(COUNTS)) == {"a": 2, "b": 1}
    assert_same_rows(spark.read.parquet(f"{tmp_path}/given"), counts(a=1, b=1))


def test_table_enforces_schema(tables, counts):
    tables.create_if_absent(COUNTS)
    assert read_counts(tables) == {}
    with pytest.raises(SchemaError, match="year is not declared; n is missing"):
        COUNTS.upsert(counts(a=1).withColumnRenamed("n", "year"))
    with pytest.raises(SchemaError, match="is stored as"):
        tables.read(Table("counts", struct_of(id=STRING), ("id",)))


def test_manifest_log_tracks_latest_version_and_rejects_conflicting_writes(
    spark, tmp_path
):
    manifest_log = files.ManifestLog(spark, str(tmp_path))
    for version in range(1, 11):
        assert manifest_log.latest_version() == version - 1
        manifest_log.publish(version, {"writer": "first"})
    with pytest.raises(FileExistsError):
        manifest_log.publish(10, {"writer": "second"})
    assert manifest_log.read(10) == {"writer": "first"}


def test_conform_to_schema_accepts_extra_columns_and_narrower_types(spark):
    source_df = spark.sql(
        "SELECT 1 AS extra, TIMESTAMP_NTZ '2024-01-01 00:00:00.000007' AS modified, 8.6BD AS rating,"
        " '' AS description, 'T' AS title, 'f1' AS id"
    )
    modified = datetime(2024, 1, 1, microsecond=7, tzinfo=UTC)
    assert collect_records(conform_to_schema(source_df, "film_work")) == [
        {
            "id": "f1",
            "title": "T",
            "description": "",
            "rating": 8.6,
            "modified": modified,
        }
    ]
    with pytest.raises(SchemaError, match="rating is missing"):
        conform_to_schema(source_df.drop("rating"), "film_work")


def test_orc_source_matches_parquet(spark, awkward_dir, tmp_path):
    person_df = read_table(spark, awkward_dir, "person")
    person_df.write.orc(f"{tmp_path}/person.orc")
    assert_same_rows(
        *FileSource(str(tmp_path), "orc").read_tables(spark, "person"), person_df
    )


@pytest.mark.parametrize("slices", [1, 2, 7])
def test_every_id_matches_exactly_one_partition_predicate(spark, slices):
    ids = [
        None,
        "",
        "zzz",
        str(uuid.UUID(int=2**127)),
        *(str(uuid.UUID(int=n * 2**122 + 1)) for n in range(64)),
    ]
    ids_df = create_literal_df(
        spark, [{"id": value} for value in ids], struct_of(id=STRING)
    )
    match_count_expr = " + ".join(
        f"if({predicate}, 1, 0)"
        for predicate in build_uuid_partition_predicates("id", slices)
    )
    assert {row[0] for row in ids_df.selectExpr(match_count_expr).collect()} == {1}


def test_jdbc_reads_are_partitioned_by_film_id_or_primary_key(
    spark, four_films_dir, monkeypatch
):
    jdbc_calls = {}

    def fake_jdbc(_reader, url, table, predicates, properties):
        jdbc_calls[table] = url, predicates, properties["user"]
        return read_table(spark, four_films_dir, table.removeprefix("content."))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # The JDBC URL and username are dummy values.
    catalog = JdbcSource("jdbc:example://films", {"user": "reader"}, slices=4).read(
        spark
    )
    assert set(jdbc_calls) == {f"content.{name}" for name in CATALOG_TABLES}
    assert jdbc_calls["content.person_film_work"] == (
        "jdbc:example://films",
        build_uuid_partition_predicates("film_work_id", 4),
        "reader",
    )
    assert catalog.film_work.count() == 4


def test_bulk_files_keep_action_document_pairs_and_round_trip(
    spark, awkward_dir, tmp_path, configured
):
    documents_df = read_table(spark, awkward_dir, "movies")
    bulk.write_bulk_files(documents_df.limit(1), str(tmp_path))
    export_path = bulk.write_bulk_files(
        documents_df, str(tmp_path), documents_per_file=7
    )
    assert bulk.get_current_export_path(spark, str(tmp_path)) == export_path

    exported_documents = {}
    for path in Path(export_path).glob("*.txt"):
        lines = [json.loads(line) for line in path.read_bytes().splitlines()]
        assert len(lines) <= 14
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            assert action == {"index": {"_index": "movies", "_id": document["id"]}}
            exported_documents[document["id"]] = document
    assert exported_documents == index_by_id(documents_df)

    configured({"spark.sql.files.maxPartitionBytes": "997"})
    assert_same_rows(
        bulk.read_bulk_files(spark, export_path).select(*DOCUMENT_COLUMNS), documents_df
    )


def test_rerun_replaces_export_only_on_success(spark, awkward_dir, tmp_path):
    documents_df = read_table(spark, awkward_dir, "movies")
    for _ in range(2):
        bulk.write_bulk_files(documents_df, str(tmp_path))
    with pytest.raises(Exception, match="id is null"):
        bulk.write_bulk_files(
            documents_df.withColumn("id", F.nullif("id", F.lit("f20"))), str(tmp_path)
        )
    assert (
        sum(len(path.read_bytes().splitlines()) for path in tmp_path.rglob("*.txt"))
        == 2 * documents_df.count()
    )


def test_export_from_another_run_is_reported_as_superseded_but_not_deleted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    documents_df = read_table(spark, awkward_dir, "movies")
    previous_export_path = bulk.write_bulk_files(documents_df, str(tmp_path))
    monkeypatch.setattr(files.VersionedOutput, "_written", {})
    bulk.write_bulk_files(documents_df, str(tmp_path))
    assert files.VersionedOutput(spark, str(tmp_path)).superseded() == [
        previous_export_path
    ]


def test_catalog_snapshot_can_be_retried_and_rerun(
    spark, four_films_dir, awkward_dir, tmp_path
):
    class FailingSource(FileSource):
        def load(self, spark, name):
            df = super().load(spark, name)
            return (
                df.filter(F.raise_error("failed for the test").isNull())
                if name == "person"
                else df
            )

    snapshot_catalog(spark, FileSource(four_films_dir), str(tmp_path))
    with pytest.raises(Exception, match="failed for the test"):
        snapshot_catalog(spark, FailingSource(awkward_dir), str(tmp_path))
    assert FileSource(str(tmp_path)).read(spark).film_work.count() == 4
    snapshot_catalog(spark, FileSource(awkward_dir), str(tmp_path))
    assert FileSource(str(tmp_path)).read(spark).film_work.count() == 40
    assert len(list(tmp_path.rglob("film_work.parquet"))) == 1


def test_index_mapping_is_strict_and_covers_all_document_columns():
    mappings = bulk.build_index_definition()["mappings"]
    text_mapping = {"type": "text", "analyzer": "ru_en"}
    assert (mappings["dynamic"], set(mappings["properties"])) == (
        "strict",
        set(DOCUMENT_COLUMNS),
    )
    assert mappings["properties"]["title"] == {
        **text_mapping,
        "fields": {"raw": {"type": "keyword"}},
    }
    assert mappings["properties"]["actors"]["properties"] == {
        "id": {"type": "keyword"},
        "name": text_mapping,
    }


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_path = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            urlparse(scratch.get_checkpoint_folder(spark)).path
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_checkpoint_folder(fake_spark) == "hdfs:///shared"
