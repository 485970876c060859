"""Update stored counts incrementally from additions and removals, avoiding a full recount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.pushdown import filter_by_keys
from cinefold.sources.scratch import materialize


def apply_count_deltas(
    stored: DataFrame, keys: Sequence[str], added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return updated counts only for keys with a nonzero delta. All inputs have the same key and count columns."""
    count_columns = [column for column in stored.columns if column not in keys]
    deltas = materialize(
        added.unionByName(
            removed.withColumns({column: -F.col(column) for column in count_columns})
        )
        .groupBy(*keys)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .filter(F.exists(F.array(*count_columns), lambda delta: delta != 0))
    )
    existing = filter_by_keys(stored, deltas.select(*keys)).select(
        *keys, F.struct(*count_columns).alias("before")
    )
    return deltas.join(existing, list(keys), "left").select(
        *keys,
        *(
            (F.col(column) + F.zeroifnull(F.col("before")[column])).alias(column)
            for column in count_columns
        )
    )
