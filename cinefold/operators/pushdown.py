"""Predicate pushdown for small sets of keys.

A join scans the whole table however few rows match, whereas a pushed-down filter becomes an index lookup in a database
and skips most of a sorted file. Large key sets are never collected: downstream joins filter the rows instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.operators.changes import get_affected_film_ids
from cinefold.sources.catalog import Catalog
from cinefold.sources.scratch import materialize
from cinefold.sources.screens import apply_bloom_filter

MAX_PUSHED_VALUES = 500


def collect_pushdown_values(df: DataFrame, column: Column | str) -> list | None:
    """Collect the column's distinct non-null values, or return ``None`` if there are over ``MAX_PUSHED_VALUES``."""
    rows = df.select(column).dropna().distinct().take(MAX_PUSHED_VALUES + 1)
    return sorted(row[0] for row in rows) if len(rows) <= MAX_PUSHED_VALUES else None


def build_in_filter(column: str, values: list[str] | None) -> Column:
    """Build an ``IN`` predicate from the result of :func:`collect_pushdown_values`. ``None`` matches every row."""
    return F.lit(True) if values is None else F.col(column).isin(values)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on all key columns. The last key column is also used to filter the scan."""
    values = collect_pushdown_values(keys, keys.columns[-1])
    prefiltered = (
        apply_bloom_filter(df, keys)
        if values is None
        else df.filter(build_in_filter(keys.columns[-1], values))
    )
    return prefiltered.join(keys, keys.columns, "left_semi").select(*df.columns)


def prune_catalog_for_edits(catalog: Catalog, edits: DataFrame) -> Catalog:
    """Prune the catalog to the films affected by the ``(source, id)`` edits, keeping all rows those films reference.

    A small batch of edits then costs a few lookups instead of full table scans. Large batches get the full catalog.
    """
    edited_ids = collect_pushdown_values(edits, "id")
    if edited_ids is None:
        return catalog
    lookup_catalog = catalog._replace(
        genre_film_work=catalog.genre_film_work.filter(
            build_in_filter("genre_id", edited_ids)
        ),
        person_film_work=catalog.person_film_work.filter(
            build_in_filter("person_id", edited_ids)
        ),
    )
    film_ids = collect_pushdown_values(
        get_affected_film_ids(edits, lookup_catalog), "id"
    )
    if film_ids is None:
        return catalog
    film_filter = build_in_filter("film_work_id", film_ids)
    # Materialize, or a credit inserted between two reads could reference a person that the person filter excludes.
    credits = materialize(catalog.person_film_work.filter(film_filter))
    return catalog._replace(
        film_work=catalog.film_work.filter(build_in_filter("id", film_ids)),
        person=catalog.person.filter(
            build_in_filter("id", collect_pushdown_values(credits, "person_id"))
        ),
        genre_film_work=catalog.genre_film_work.filter(film_filter),
        person_film_work=credits,
    )
