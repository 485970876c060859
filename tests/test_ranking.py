"""Tests for row numbering and top-k when groups span multiple partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinefold.operators.changes import plan_backfill_chunks
from cinefold.operators.ranking import add_row_numbers, top_k
from tests.four_films import timestamp_at_hour
from tests.support import assert_same_rows, index_by_id, create_df


@pytest.fixture
def rows(spark, configured):
    """Return a skewed DataFrame with half its rows in one group, and ties and nulls in the sort column."""
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    return spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 41) AS team", "nullif(hash(id) % 9, 0) AS score"
    )


def rank_with_window(df, group_by, order_by):
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_add_row_numbers_matches_window_function(rows, group_by):
    order_by = [F.desc_nulls_first("score"), "id"]
    assert_same_rows(
        add_row_numbers(rows, group_by, order_by, "place"),
        rank_with_window(rows, group_by, order_by),
    )


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_k_matches_window_function(rows, k):
    expected = rank_with_window(rows, ["team"], ["score", "id"]).filter(
        F.col("place") <= k
    )
    assert_same_rows(top_k(rows, ["team"], ["score", "id"], k, "place"), expected)


def test_backfill_chunks_keep_equal_timestamps_together(spark):
    hours = {"a": 1, "b": 2, "c": 2, "d": 2, "e": 2, "f": 3, "g": 4, "too early": 0}
    films = create_df(
        spark,
        "film_work",
        [
            {"id": film, "modified": timestamp_at_hour(hour)}
            for film, hour in hours.items()
        ],
    )
    chunks = index_by_id(
        plan_backfill_chunks(films, timestamp_at_hour(0), chunk_size=2)
    )
    assert {
        film: (row["chunk_no"], row["chunk_size"], row["chunk_mark"])
        for film, row in chunks.items()
    } == {
        **dict.fromkeys("abcde", (0, 5, timestamp_at_hour(2))),
        "f": (2, 1, timestamp_at_hour(3)),
        "g": (3, 1, timestamp_at_hour(4)),
    }
