"""Tests for search on the four-film dataset and for incremental index updates."""

import math
import re

import pytest

from cinefold.operators import fuzzy, pushdown, search
from cinefold.operators.pages import build_responses
from cinefold.plans.index import (
    FIELDS,
    POSTINGS,
    TERMS,
    build_index,
    sync_index,
    open_index,
)
from cinefold.plans.rebuild import rebuild_collection
from cinefold.sources import files, requests
from cinefold.sources.catalog import FileSource
from cinefold.sources.collection import DOCUMENTS, open_collection
from cinefold.sources.store import Store
from cinefold.sources.tables import read_table, table_path
from tests.support import assert_same_rows, create_df, collect_records

SEARCH_FIELDS = ["actors_names", "writers_names", "title", "description", "genres"]
SEARCH_CASES = {
    "everything": (requests.match_all(), {"f1", "f2", "f3", "f4"}),
    "id": (requests.term("id", "f4"), {"f4"}),
    "keywords are case-sensitive": (requests.term("genres", "drama"), set()),
    "either name": (
        requests.nested("actors", [("actors.name", "Greg Camp")]),
        {"f1", "f2"},
    ),
    "both names": (
        requests.nested("actors", [("actors.name", "Greg"), ("actors.name", "Camp")]),
        {"f1"},
    ),
    "both names in a flat list": (
        requests.must([("actors_names", "Greg"), ("actors_names", "Camp")]),
        {"f1", "f2"},
    ),
    "placeholder": (requests.query_string("N//A"), {"f3"}),
    "fuzzy": (requests.multi_match("camp", SEARCH_FIELDS), {"f1", "f2"}),
    "swapped letters": (requests.multi_match("cmap", ["title"]), {"f1"}),
    "english stem": (requests.match("description", "camp"), {"f1"}),
    "russian stem": (requests.match("title", "война"), {"f3"}),
    "only stop words": (requests.match("description", "the и"), set()),
    "vast page": (
        requests.term("genres", "Drama", top_n=2**31 - 1),
        {"f1", "f2", "f3"},
    ),
    "facet": (requests.terms("genres"), set()),
}


@pytest.fixture(scope="module")
def index(spark, four_films_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("search")
    documents = rebuild_collection(
        spark, FileSource(four_films_dir), f"{folder}/documents"
    )
    return open_index(
        build_index(
            documents,
            read_table(spark, four_films_dir, "stop_words"),
            f"{folder}/index",
        )
    )


@pytest.fixture(scope="module")
def answers(spark, index):
    requests_df = requests.create_requests_df(
        spark, (request for request, _ in SEARCH_CASES.values())
    )
    rows = collect_records(
        build_responses(index, search.analyze_requests(requests_df, index.analyzer))
    )
    return {list(SEARCH_CASES)[row["request_id"] - 1]: row for row in rows}


@pytest.mark.parametrize("name", SEARCH_CASES)
def test_search_finds_the_expected_films(answers, name):
    assert set(answers[name]["hit_ids"]) == SEARCH_CASES[name][1]


def test_facet_counts_documents(answers):
    assert answers["facet"]["buckets"] == [
        {"value": "Drama", "doc_count": 3},
        {"value": "Sci-Fi", "doc_count": 1},
    ]


def test_score_is_bm25(answers):
    # The three descriptions have 3, 4 and 2 terms; the query term occurs once in the first.
    idf = math.log(1 + (3 - 1 + 0.5) / (1 + 0.5))
    assert answers["english stem"]["max_score"] == pytest.approx(
        idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 3 / 3))
    )
    assert answers["placeholder"]["max_score"] == pytest.approx(
        idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 4 / 3))
    )


def test_term_pushdown_and_fallback_return_same_hits(spark, index, monkeypatch, capsys):
    queries = search.analyze_requests(
        requests.create_requests_df(spark, [requests.match("title", "camp lamp")]),
        index.analyzer,
    )
    pushdown_hits = search.hits(search.clause_scores(index, queries))
    pushdown_hits.explain("formatted")
    assert "In(term, [camp,lamp])" in capsys.readouterr().out
    monkeypatch.setattr(pushdown, "MAX_PUSHED_VALUES", 1)
    assert_same_rows(search.hits(search.clause_scores(index, queries)), pushdown_hits)


def test_incremental_index_matches_full_rebuild(spark, awkward_dir, tmp_path):
    stop_words = read_table(spark, awkward_dir, "stop_words")
    collection = open_collection(
        spark, f"{tmp_path}/documents", starting_from=table_path(awkward_dir, "movies")
    )
    index_store = Store(spark, f"{tmp_path}/followed")
    sync_index(collection, stop_words, index_store.path)

    def make_docs(**titles):
        return create_df(
            spark,
            "movies",
            [{"id": film_id, "title": title} for film_id, title in titles.items()],
        )

    collection.commit(
        DOCUMENTS.upsert(
            make_docs(f12="Passing Draft", new="Harbor"), deleting=make_docs(f13=None)
        )
    )
    collection.commit(DOCUMENTS.upsert(make_docs(f12=None)))
    update = sync_index(collection, stop_words, index_store.path)
    assert {row["id"] for row in collect_records(update.old)} == {"f12", "f13"}

    rebuilt = build_index(collection.read(DOCUMENTS), stop_words, f"{tmp_path}/rebuilt")
    for table in (POSTINGS, TERMS, FIELDS):
        assert_same_rows(index_store.read(table), rebuilt.read(table))

    version = index_store.snapshot().version
    sync_index(collection, stop_words, index_store.path)
    assert index_store.snapshot().version == version

    sync_index(collection, stop_words.filter("word != 'the'"), index_store.path)
    assert (
        not index_store.read(TERMS)
        .filter("field = 'description' AND term = 'the'")
        .isEmpty()
    )


@pytest.fixture
def followed(spark, awkward_dir, tmp_path):
    """Return a collection, its index store, and a function that syncs the index."""
    stop_words = read_table(spark, awkward_dir, "stop_words")
    collection = open_collection(
        spark, f"{tmp_path}/documents", starting_from=table_path(awkward_dir, "movies")
    )
    sync_index(collection, stop_words, f"{tmp_path}/index")
    index_store = Store(spark, f"{tmp_path}/index")
    return (
        collection,
        index_store,
        lambda: sync_index(collection, stop_words, index_store.path),
    )


def test_field_and_term_filters_push_down_to_base_and_delta_after_two_updates(
    spark, followed, plan_of
):
    collection, index_store, run_sync = followed
    for title in ("Harbor", "Harbor Lamp"):
        collection.commit(
            DOCUMENTS.upsert(
                create_df(spark, "movies", [{"id": "new", "title": title}])
            )
        )
        run_sync()
    index = open_index(index_store.snapshot())
    queries = search.analyze_requests(
        requests.create_requests_df(spark, [requests.match("title", "harbor")]),
        index.analyzer,
    )
    hits = search.clause_scores(index, queries)
    scans = re.findall(r"FileScan parquet .*/postings/.*", plan_of(hits))
    postings_scans = [scan for scan in scans if "tf:bigint" in scan]
    assert len(postings_scans) == 2
    filter_pattern = (
        r"PartitionFilters: .*= title.*PushedFilters: .*EqualTo\(term,harbor"
    )
    assert all(re.search(filter_pattern, scan) for scan in postings_scans)
    assert all(
        re.search(r"PartitionFilters: [^]]*= id", scan)
        for scan in scans
        if scan not in postings_scans
    )
    assert [row.id for row in hits.collect()] == ["new"]


@pytest.mark.parametrize("history_is_retained", [True, False])
def test_compaction_causes_no_reindexing_or_missed_changes(
    spark, followed, monkeypatch, history_is_retained
):
    collection, index_store, run_sync = followed
    monkeypatch.setattr(files, "exists", lambda *_: history_is_retained)
    collection.compact(DOCUMENTS)
    assert all(postings.isEmpty() for postings in run_sync())

    upserts, deletes = (
        create_df(spark, "movies", [{"id": film_id}]) for film_id in ("f12", "f13")
    )
    collection.commit(DOCUMENTS.upsert(upserts, deleting=deletes))
    collection.compact(DOCUMENTS)
    assert [
        {row["id"] for row in collect_records(postings)} for postings in run_sync()
    ] == [{"f12", "f13"}, {"f12"}]
    assert (
        open_index(index_store.snapshot()).document_count()
        == collection.read(DOCUMENTS).count()
    )


def test_titles_with_common_prefix_are_partitioned_across_blocks(spark, scratch_tables):
    titles = spark.range(100, 900).selectExpr(
        "'title.raw' AS field", "concat('The Return ', id) AS term", "1 AS df"
    )
    query_terms = spark.sql(
        "SELECT 'title.raw' AS field, 'The Rteurn 123' AS query_term"
    )
    matched_suffixes = {
        int(row.term[-3:])
        for row in fuzzy.find_fuzzy_matches(query_terms, titles).collect()
    }
    assert matched_suffixes == {132, 213} | {
        n for n in range(100, 900) if sum(map(str.__ne__, str(n), "123")) <= 1
    }
    (probes,) = scratch_tables()
    assert probes.select("part").distinct().count() == fuzzy.KEYWORD_PARTS


def test_open_index_raises_when_index_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_index(Store(spark, str(tmp_path)).snapshot())
