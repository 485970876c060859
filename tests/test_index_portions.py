"""Tests that the number of postings per indexing task stays bounded as the collection grows."""

import pyarrow.parquet as pq

from cinefold.operators import indexing
from cinefold.plans import index
from tests.support import create_df


def test_postings_sort_bounds_documents_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index, "DOCUMENTS_PER_TASK", 50)
    create_df(
        spark, "movies", [{"id": f"f{n}", "title": "storm"} for n in range(400)]
    ).coalesce(1).write.parquet(f"{tmp_path}/movies")
    index.build_index(
        spark.read.parquet(f"{tmp_path}/movies"),
        create_df(spark, "stop_words", []),
        f"{tmp_path}/index",
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("index/postings/*/field=title/*.parquet")
    ]
    assert sum(row_counts) == 400 and max(row_counts) < 75


def test_diff_postings_repartitions_before_aggregating(spark, monkeypatch, plan_of):
    monkeypatch.setattr(indexing, "POSTINGS_PER_TASK", 30)
    columns = (
        "'title' AS field",
        "'storm' AS term",
        "string(id) AS id",
        "-1 AS child",
        "1L AS tf",
    )
    diff_df = indexing.diff_postings(
        spark.range(100).selectExpr(*columns), spark.range(1, 101).selectExpr(*columns)
    )
    plan = plan_of(diff_df)
    assert (
        plan.rindex("HashAggregate") < plan.index("Exchange")
        and ", 7), REPARTITION_BY_NUM" in plan
    )
    assert sorted(tuple(row[2:]) for row in diff_df.collect()) == [
        ("0", -1, 1, 0),
        ("100", -1, 0, 1),
    ]
