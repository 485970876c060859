"""Data-quality checks for link tables and stored documents, and drift detection between the two."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.documents import (
    differing_fields,
    is_array_column,
    is_displayed_role,
    names_of,
)
from cinefold.schemas import CONTENT_COLUMNS, DOCUMENT, NAME_LISTS, PERSON_LISTS, STRING
from cinefold.sources.catalog import Catalog

PLACEHOLDER = "N/A"


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with exact row, null and distinct counts, even if the table is empty."""
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*profiles).alias("all")).select(
        F.lit(table_name).alias("table_name"), F.inline("all")
    )


def _filter_invalid_links(
    links: DataFrame, films: DataFrame, targets: DataFrame
) -> DataFrame:
    """Keep ``(film_work_id, target_id, surplus_rows, ignored_roles)`` rows with a nonzero count or a dangling key."""
    film_ids = films.select(
        F.col("id").alias("film_work_id"), F.lit(False).alias("missing_film")
    )
    target_ids = targets.select(
        F.col("id").alias("target_id"), F.lit(False).alias("missing_target")
    )
    return (
        links.join(film_ids, "film_work_id", "left")
        .join(target_ids, "target_id", "left")
        .fillna(True, ["missing_film", "missing_target"])
        .filter(
            "missing_film OR missing_target OR surplus_rows > 0 OR ignored_roles > 0"
        )
        .select(
            "film_work_id",
            "target_id",
            "missing_film",
            "missing_target",
            "surplus_rows",
            "ignored_roles",
        )
    )


def audit_links(catalog: Catalog) -> DataFrame:
    """Report film-genre and film-person pairs with duplicate links, dangling keys, or roles that documents ignore."""
    genre_links = catalog.genre_film_work.groupBy(
        "film_work_id", F.col("genre_id").alias("target_id")
    ).agg((F.count("*") - 1).alias("surplus_rows"), F.lit(0).alias("ignored_roles"))
    credits = (
        catalog.person_film_work.groupBy(
            "film_work_id", F.col("person_id").alias("target_id"), "role"
        )
        .agg((F.count("*") - 1).alias("repeats"))
        .groupBy("film_work_id", "target_id")
        .agg(
            F.sum("repeats").alias("surplus_rows"),
            F.count_if(~is_displayed_role()).alias("ignored_roles"),
        )
    )

    def build_report(table: str, links: DataFrame, targets: DataFrame) -> DataFrame:
        return _filter_invalid_links(links, catalog.film_work, targets).select(
            F.lit(table).alias("link_table"), "*"
        )

    return build_report("person_film_work", credits, catalog.person).unionByName(
        build_report("genre_film_work", genre_links, catalog.genre)
    )


def _document_checks() -> Iterator[tuple[str, str, Column]]:
    """Yield ``(field, problem, condition)`` for each check on a stored document."""
    for column in CONTENT_COLUMNS:
        value = F.col(column)
        if is_array_column(column):
            texts = value["name"] if column in PERSON_LISTS else value
            yield column, "missing", value.isNull() | (
                F.size(F.array_compact(value)) == 0
            )
            yield column, "placeholder", F.exists(
                texts, lambda text: text.contains(PLACEHOLDER)
            )
        elif DOCUMENT[column].dataType == STRING:
            yield column, "missing", value.isNull() | (value == "")
            yield column, "placeholder", value.contains(PLACEHOLDER)
        else:
            yield column, "missing", value.isNull()
    for people_column, names_column in NAME_LISTS.items():
        yield names_column, "names_mismatch", ~F.col(names_column).eqNullSafe(
            names_of(F.col(people_column))
        )


def audit_documents(documents: DataFrame) -> DataFrame:
    """Return ``(id, field, problem)`` for missing values, placeholders, and mismatched name and person lists."""
    findings = [
        F.when(
            condition,
            F.struct(F.lit(field).alias("field"), F.lit(problem).alias("problem")),
        )
        for field, problem, condition in _document_checks()
    ]
    return documents.select("id", F.inline(F.array_compact(F.array(*findings))))


def detect_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the ids whose stored document is ``missing``, an ``orphan`` or ``stale``, ignoring array order.

    Each row has the ``status``, the differing ``fields`` of a stale document, and the expected content in the
    ``wanted`` struct.
    """

    def pack_content(documents: DataFrame, alias: str) -> DataFrame:
        return documents.select("id", F.struct(*CONTENT_COLUMNS).alias(alias))

    current = F.col("stored")
    desired = F.col("wanted")
    status = (
        F.when(current.isNull(), "missing")
        .when(desired.isNull(), "orphan")
        .otherwise("stale")
    )
    fields = F.when(
        status == "stale", differing_fields(current, desired, ignore_order=True)
    ).otherwise(F.array())
    return (
        pack_content(expected, "wanted")
        .join(pack_content(stored, "stored"), "id", "full")
        .select("id", status.alias("status"), fields.alias("fields"), "wanted")
        .filter((F.col("status") != "stale") | (F.size("fields") > 0))
    )
