"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from cinefold.functions.text import Analyzer
from cinefold.operators import browse, pages, search
from cinefold.operators.denormalize import collect_people_by_role, build_film_documents
from cinefold.operators.indexing import build_postings
from cinefold.operators.pushdown import prune_catalog_for_edits
from cinefold.queries import reports, steps
from cinefold.queries.search import count_hits, match_bm25
from cinefold.sources import requests, tables
from cinefold.sources.catalog import FileSource


@pytest.fixture(autouse=True)
def every_input_counts_as_large(monkeypatch):
    """Disable the extra shuffle that spreads small files across all cores, since plans at scale do not have it."""
    monkeypatch.setattr(tables, "FULL_SPLIT_BYTES", 1)


def test_watermarks_are_pushed_down_and_description_is_pruned(
    spark, small_dir, plan_of
):
    plan = plan_of(steps.changed_since(spark, small_dir))
    assert plan.count("GreaterThan(modified") == 3
    assert "description" not in plan


def test_film_text_is_shuffled_once_and_never_aggregated(
    spark, small_dir, plan_of, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(build_film_documents(FileSource(small_dir).read(spark)))
    # One shuffle for each of the five tables, plus one by film for each of the two aggregated link tables.
    assert plan.count("Exchange") == 7
    assert not re.search(r"Aggregate.*description", plan)


def test_hot_person_key_triggers_skew_join(spark, plan_of, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    credits = spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id div 9)) AS film_work_id",
        "string(if(id % 3 = 0, 0, id)) AS person_id",
        "'actor' AS role",
    )
    people = spark.range(30_000).selectExpr("string(id) AS id", "'Ada' AS full_name")
    cast_sizes = collect_people_by_role(credits, people).agg(F.sum(F.size("actors")))
    cast_sizes.collect()
    assert "skew=true" in plan_of(cast_sizes)


@pytest.mark.parametrize("column", ["*", "term"])
def test_large_input_is_indexed_in_one_pass_without_a_shuffle(
    spark, small_dir, plan_of, column
):
    plan = plan_of(
        build_postings(
            tables.read_table(spark, small_dir, "movies"), Analyzer()
        ).select(column)
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(reports.top_rated_by_genre(spark, small_dir)),
    )


def test_large_page_preserves_partial_limit_for_other_requests(spark, plan_of):
    requests_df = requests.create_requests_df(
        spark, [requests.match("title", "a", top_n=size) for size in (3, 5000)]
    )
    hits = spark.range(4000).selectExpr(
        "id % 2 + 1 AS request_id", "string(id) AS id", "double(id) AS score"
    )
    first_pages = pages.get_first_pages(
        hits, requests_df, search.compute_result_limits(requests_df)
    )
    assert re.search(r"WindowGroupLimit.*, 3, Partial", plan_of(first_pages))
    assert dict(first_pages.groupBy("request_id").count().collect()) == {1: 3, 2: 2000}


def test_duplicate_notices_for_one_row_use_point_lookup(spark, four_films_dir, plan_of):
    notices = spark.range(501).selectExpr("'film_work' AS source", "'f1' AS id")
    assert "EqualTo(id,f1)" in plan_of(
        prune_catalog_for_edits(
            FileSource(four_films_dir).read(spark), notices
        ).film_work
    )


def test_id_lookup_is_pushed_down_without_explode(spark, awkward_dir, plan_of):
    requests_df = requests.create_requests_df(spark, [requests.term("id", "f12")])
    matches = browse.lookup_by_keyword(
        tables.read_table(spark, awkward_dir, "movies"), requests_df
    )
    assert "EqualTo(id,f12)" in plan_of(matches) and "Generate" not in plan_of(matches)


def test_exact_search_materializes_only_query_term_postings(
    spark, small_dir, scratch_tables
):
    match_bm25(spark, small_dir)
    (postings,) = (df for df in scratch_tables() if "tf" in df.columns)
    (query_terms,) = (
        df.select("field", "query_term")
        for df in scratch_tables()
        if "query_term" in df.columns
    )
    stored_terms = postings.filter("id IS NOT NULL").select("field", "term")
    assert not stored_terms.isEmpty() and stored_terms.subtract(query_terms).isEmpty()


def test_count_does_not_materialize_hits(spark, small_dir, scratch_tables):
    count_hits(spark, small_dir)
    assert not any("score" in df.columns for df in scratch_tables())
