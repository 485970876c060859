"""Helpers for array columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark otherwise re-evaluates it at each use inside a lambda."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, which would inline the whole expression into downstream filters."""
    return F.explode(F.array(value))


def distinct_values(values: Column | str) -> Column:
    """Remove nulls and duplicates from an array."""
    return F.array_distinct(F.array_compact(values))


def matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions))
    )


def collect_in_order(rank_col: str, item: Column | str) -> Column:
    """Collect rows already limited to the top N into an array ordered by ``rank_col``, skipping null ranks."""
    item = F.col(item) if isinstance(item, str) else item
    entry = F.when(F.col(rank_col).isNotNull(), F.struct(rank_col, item.alias("item")))
    return F.sort_array(F.collect_list(entry))["item"]
