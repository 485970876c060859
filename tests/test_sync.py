"""Tests for document sync, high-water marks and failure recovery, using the four-film catalog."""

from datetime import timedelta

import pytest

from cinefold.operators import pushdown
from cinefold.operators.denormalize import build_film_documents
from cinefold.plans.rebuild import rebuild_collection, repair_collection
from cinefold.plans.sync import SyncJob, detect_changes
from cinefold.sources.catalog import CatalogSource, FileSource
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.marks import START_DATE
from cinefold.sources.tables import SchemaError
from tests.four_films import TABLES, timestamp_at_hour
from tests.support import assert_same_rows, index_by_id, create_df, collect_records


class EditableSource(CatalogSource):
    def __init__(self):
        self.rows = {name: list(rows) for name, rows in TABLES.items()}
        self.film_columns = ["*"]

    def load(self, spark, name):
        return create_df(spark, name, self.rows[name]).selectExpr(
            self.film_columns if name == "film_work" else "*"
        )


@pytest.fixture
def job(spark, tmp_path):
    return SyncJob(
        spark, EditableSource(), f"{tmp_path}/documents", f"{tmp_path}/marks"
    )


def list_files(folder):
    return sorted(path for path in folder.rglob("*") if path.is_file())


def test_documents_distinguish_null_from_empty_and_keep_duplicate_names(
    spark, four_films_dir
):
    documents = index_by_id(
        build_film_documents(FileSource(four_films_dir).read(spark))
    )
    greg = [{"id": "p1", "name": "Greg Camp"}]
    assert [
        documents["f1"][column] for column in ("directors", "actors", "writers")
    ] == [greg, greg, None]
    assert documents["f2"]["actors_names"] == ["Greg Novak", "Ada Camp", "Ada Camp"]
    assert (documents["f3"]["genres"], documents["f3"]["imdb_rating"]) == (
        ["Drama", "Sci-Fi"],
        8.6,
    )
    assert [
        documents["f4"][column] for column in ("genres", "directors", "directors_names")
    ] == [[None], None, []]


@pytest.mark.parametrize(
    ("source", "mark", "films", "new_mark"),
    [
        ("film_work", timestamp_at_hour(0), {"f2", "f4"}, timestamp_at_hour(1)),
        (
            "film_work",
            timestamp_at_hour(1) - timedelta(microseconds=1),
            {"f2", "f4"},
            timestamp_at_hour(1),
        ),
        ("genre", timestamp_at_hour(0), {"f3"}, timestamp_at_hour(2)),
        # Updating a producer refreshes f1. A later update to a person with no films does not advance the watermark.
        ("person", timestamp_at_hour(0), {"f1", "f3"}, timestamp_at_hour(2)),
        ("person", timestamp_at_hour(2), set(), timestamp_at_hour(2)),
    ],
)
def test_detect_changes_finds_affected_films_and_advances_watermarks(
    spark, four_films_dir, source, mark, films, new_mark
):
    changes = detect_changes(
        FileSource(four_films_dir).read(spark), {source: mark}, [source]
    )
    assert (set(index_by_id(changes.refreshes)), changes.films, changes.marks) == (
        films,
        len(films),
        {source: new_mark},
    )


def test_small_change_sets_use_predicate_pushdown_and_match_fallback(
    spark, four_films_dir, monkeypatch, capsys
):
    catalog = FileSource(four_films_dir).read(spark)
    watermarks = {"person": timestamp_at_hour(0)}
    pushdown_df = detect_changes(catalog, watermarks, ["person"]).documents
    pushdown_df.explain("formatted")
    plan = capsys.readouterr().out
    assert all(
        predicate in plan
        for predicate in (
            "In(id, [f1,f3])",
            "In(film_work_id, [f1,f3])",
            "In(id, [p1,p5])",
        )
    )
    # The two updated people appear in two films, which have five credits in total.
    for limit in (1, 2):
        monkeypatch.setattr(pushdown, "MAX_PUSHED_VALUES", limit)
        assert_same_rows(
            detect_changes(catalog, watermarks, ["person"]).documents, pushdown_df
        )


def test_polling_syncs_updates_and_skips_writes_when_unchanged(spark, job, tmp_path):
    polls = job.poll(pause_seconds=0)
    assert next(polls) == 4
    assert job.marks.load() == {
        "film_work": timestamp_at_hour(1),
        "genre": timestamp_at_hour(2),
        "person": timestamp_at_hour(2),
    }

    edited_at = timestamp_at_hour(5) + timedelta(microseconds=7)
    job.source.rows["person"][1] = ("p2", "Gregor Novak", edited_at)
    job.source.rows["film_work"].append(("f5", "New", None, None, timestamp_at_hour(4)))
    assert next(polls) == 2
    assert job.marks.load() == {
        "film_work": timestamp_at_hour(4),
        "genre": timestamp_at_hour(2),
        "person": edited_at,
    }
    assert_same_rows(
        job.collection.read(DOCUMENTS), build_film_documents(job.source.read(spark))
    )

    files_before = list_files(tmp_path)
    assert next(polls) == 0
    assert list_files(tmp_path) == files_before


def test_restart_before_watermark_commit_causes_no_data_loss_or_duplicates(spark, job):
    job.store_documents()
    assert set(job.marks.load().values()) == {START_DATE}
    assert len(index_by_id(job.collection.read(DOCUMENTS))) == 4

    restarted_job = SyncJob(spark, job.source, job.target, job.state)
    assert list(restarted_job.poll(2, pause_seconds=0)) == [4, 0]
    assert_same_rows(
        restarted_job.collection.read(DOCUMENTS),
        build_film_documents(job.source.read(spark)),
    )


def test_single_table_sync_advances_only_its_own_watermark(job):
    job.run_cycle(["genre"])
    assert job.marks.load() == {
        "film_work": START_DATE,
        "genre": timestamp_at_hour(2),
        "person": START_DATE,
    }


def test_column_type_mismatch_fails_without_writing(job, tmp_path):
    job.source.film_columns = ["id", "42 AS title", "description", "rating", "modified"]
    with pytest.raises(SchemaError, match="title is int, not string"):
        job.run_cycle()
    assert list_files(tmp_path) == []


def test_failed_document_write_does_not_advance_watermarks(job):
    job.source.film_columns = [
        "id",
        "title",
        "description",
        "CAST(title AS DOUBLE) AS rating",
        "modified",
    ]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        job.run_cycle()
    assert set(job.marks.load().values()) == {START_DATE}
    assert collect_records(job.collection.read(DOCUMENTS)) == []


def test_repair_applies_deletes_and_link_changes_idempotently(spark, job):
    rebuild_collection(spark, job.source, job.target)
    job.source.rows["film_work"][3] = ("f5", "New", None, None, None)
    job.source.rows["genre_film_work"].append(("f1", "g3"))

    repairs = index_by_id(repair_collection(spark, job.source, job.target))
    assert {film_id: row["action"] for film_id, row in repairs.items()} == {
        "f1": "replace",
        "f4": "delete",
        "f5": "insert",
    }
    assert_same_rows(
        job.collection.read(DOCUMENTS), build_film_documents(job.source.read(spark))
    )

    version = job.collection.snapshot().version
    assert collect_records(repair_collection(spark, job.source, job.target)) == []
    assert job.collection.snapshot().version == version
