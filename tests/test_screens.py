"""Tests that Bloom filters prune rows before shuffles without changing results."""

import pytest

from cinefold.operators.changes import get_affected_film_ids
from cinefold.operators.denormalize import (
    build_documents_for_films,
    build_film_documents,
)
from cinefold.operators.pushdown import filter_by_keys
from cinefold.schemas import LONG, struct_of
from cinefold.sources import screens
from cinefold.sources.catalog import FileSource
from cinefold.sources.store import Store, Table
from cinefold.sources.tables import read_table
from tests.support import assert_same_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates = {
        row.id
        for row in screens.apply_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 10)
        ).collect()
    }
    assert candidates >= set(range(0, 20_000, 10)) and len(candidates) < 2100


@pytest.mark.parametrize("words", [1, 8, 1 << 20])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screens, "SCREEN_WORDS", words)
    df = spark.range(900).selectExpr("nullif(id % 400, 7) AS key", "id")
    keys = spark.range(150).selectExpr("int(nullif(id % 100 * 3, 9)) AS key")
    for left_keys in (None, df.select("key")):
        assert_same_rows(
            screens.anti_join_keys(df, keys, left_keys),
            df.join(keys, "key", "left_anti"),
        )


def test_table_with_large_deltas_is_read_and_compacted_with_bloom_filters(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(screens, "MIN_SCREENED_BYTES", 0)
    monkeypatch.setattr(screens, "SCREEN_WORDS", 2)
    table = Table(
        "wide", struct_of(id=LONG, a=LONG, b=LONG, c=LONG), ("id",), sort_by=("b",)
    )
    store = Store(spark, str(tmp_path))

    def make_df(start, stop, value):
        return spark.range(start, stop).selectExpr(
            "id", f"{value}L AS a", "-id AS b", "id AS c"
        )

    store.commit(table.replace(make_df(0, 100, 1)))
    store.commit(table.upsert(make_df(40, 120, 2)))
    store.commit(table.upsert(make_df(60, 80, 3), deleting=spark.range(30, 50)))
    expected = (
        make_df(0, 30, 1)
        .union(make_df(50, 60, 2))
        .union(make_df(60, 80, 3))
        .union(make_df(80, 120, 2))
    )
    assert "_bits" in plan_of(store.read(table))
    assert_same_rows(store.read(table), expected)
    assert_same_rows(store.compact(table).read(table), expected)


def test_false_positive_links_do_not_affect_documents(
    spark, awkward_dir, monkeypatch, plan_of
):
    monkeypatch.setattr(screens, "MIN_SCREENED_BYTES", 0)
    monkeypatch.setattr(screens, "SCREEN_WORDS", 1)
    catalog = FileSource(awkward_dir).read(spark)
    predicate = "hash(id) % 2 = 0"
    ids = catalog.film_work.filter(predicate).select("id")
    documents = build_documents_for_films(catalog, ids.union(ids))
    assert "_bits" in plan_of(documents)
    assert_same_rows(documents, build_film_documents(catalog).filter(predicate))


def test_affected_film_ids_unchanged_with_bloom_filters(
    spark, awkward_dir, monkeypatch, plan_of
):
    catalog = FileSource(awkward_dir).read(spark)
    updates = read_table(spark, awkward_dir, "row_updates")
    expected = get_affected_film_ids(updates, catalog)
    monkeypatch.setattr(screens, "MIN_SCREENED_BYTES", 0)
    assert "_bits" in plan_of(get_affected_film_ids(updates, catalog))
    assert_same_rows(get_affected_film_ids(updates, catalog), expected)


def test_filter_by_keys_uses_bloom_filter_above_pushdown_limit(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(screens, "SCREEN_WORDS", 32)
    links = spark.range(3000).selectExpr(
        "id % 7 AS person_id", "id AS film_work_id", "'actor' AS role"
    )
    expected = links.filter("film_work_id % 3 = 0")
    actual = filter_by_keys(links, expected.drop("role"))
    assert "_bits" in plan_of(actual)
    assert_same_rows(actual, expected)
