"""Skew-resistant ranking within groups.

A plain window function sends each group to a single task. These operators avoid that, so they scale even when
one group makes up most or all of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.sources.scratch import materialize

# Below this k, Spark applies a filter on ``row_number`` in every task before the shuffle (group limit pushdown).
GROUP_LIMIT_THRESHOLD = 1000


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. Group keys must not be null.

    Rows are range-partitioned, so a large group spans many tasks. A row's number is its position within its partition
    plus the group's row count in preceding partitions; only those counts go through a window function.
    """
    sort_cols = [*group_by, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    join_keys = ["_range", *group_by]
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_range")
    ) - F.col("_rows")
    offsets = (
        partitioned.groupBy(*join_keys)
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select(*join_keys, (preceding_count + 1 - F.col("_first")).alias("_shift"))
    )
    return partitioned.join(offsets, join_keys).select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Each task shuffles at most ``k`` rows per group. If ``k`` is too large for that, all rows are numbered first.
    """
    if k < GROUP_LIMIT_THRESHOLD:
        ranked = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked = add_row_numbers(df, group_by, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions rank lowest."""
    return top_k(
        df, key_cols, [F.desc(column) for column in version_cols], 1, "_place"
    ).drop("_place")
