"""Tests for validating and loading JSON submissions. All payloads, including the malformed ones, are synthetic."""

import pytest
from cinefold.plans.load import QUARANTINE, load_batches, load_submissions
from cinefold.sources.collection import DOCUMENTS
from cinefold.sources.store import Store
from tests.support import index_by_id, create_df, collect_records

VALIDATION_CASES = {
    '{"id": "f1", "description": null, "imdb_rating": null, "directors": null}': set(),
    ' {"id": "f1", "imdb_rating": " +7.5e0 ", "actors": [null, {}, {"name": null}], "genres": [null]}\n': set(),
    '{"\\u0069d": "f1"}': set(),
    '{"id": "f1", "imdb_rating": "N/A"}': {("imdb_rating", "float_parsing")},
    '{"id": "f1", "imdb_rating": "7.5d"}': {("imdb_rating", "float_parsing")},
    '{"id": "f1", "imdb_rating": true}': {("imdb_rating", "number_type")},
    '{"id": "f1", "title": 42, "genres": "Drama"}': {
        ("title", "string_type"),
        ("genres", "list_type"),
    },
    '{"id": "f1", "genres": ["Drama", 1]}': {("genres", "element_type")},
    '{"id": "f1", "actors": [{"id": "p1"}, {"id": 2}]}': {("actors", "element_type")},
    '{"id": "f1", "year": null}': {("year", "undeclared_key")},
    '{"id": "f1", "actors": [{"id": "p1"}, {"ID": "p2"}]}': {
        ("actors", "undeclared_key")
    },
    '{"id": ""}': {("id", "missing_id")},
    "{}": {("id", "missing_id")},
    **dict.fromkeys(
        [
            None,
            "",
            '[{"id": "f1"}]',
            "{'id': 'f1'}",
            '{"id": "f1",}',
            '{"id": "f1", "imdb_rating": NaN}',
            '{"id": "f1"} trailing',
            '{"id": "f1"}, {"id": "f2"}',
            '{"id": "f1"}, 1]',
        ],
        {("$", "not_object")},
    ),
}


def test_load_ignores_duplicate_and_stale_submissions(spark, tmp_path):
    newer = (5, 1, '{"id": "f1", "imdb_rating": "8.6"}')
    older = (4, 1, '{"id": "f1"}')
    invalid = (6, 1, '{"id": 1}')
    load_submissions(
        create_df(spark, "raw_documents", [newer, invalid, invalid]), str(tmp_path)
    )
    stored = load_submissions(
        create_df(spark, "raw_documents", [older, invalid]), str(tmp_path)
    )
    assert {
        film_id: row["imdb_rating"]
        for film_id, row in index_by_id(stored.read(DOCUMENTS)).items()
    } == {"f1": 8.6}
    assert collect_records(stored.read(QUARANTINE)) == [
        {
            "submission_id": 6,
            "batch_id": 1,
            "errors": [{"field": "id", "error": "string_type"}],
            "body": '{"id": 1}',
        }
    ]


def test_type_error_aborts_batch_but_undeclared_key_does_not(spark, tmp_path):
    rows = [
        (1, 1, '{"id": "a"}'),
        (2, 1, '{"title": 1}'),
        (3, 2, '{"id": "c"}'),
        (4, 2, '{"id": "d", "year": 1}'),
    ]
    report = load_batches(create_df(spark, "raw_documents", rows), str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert {row["batch_id"]: row["status"] for row in collect_records(report)} == {
        1: "aborted",
        2: "loaded",
    }
    assert set(index_by_id(store.read(DOCUMENTS))) == {"c"}
    assert {
        row["submission_id"] for row in collect_records(store.read(QUARANTINE))
    } == {2, 4}
