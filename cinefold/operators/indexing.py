"""The inverted index: postings and the statistics used for ranking.

A *unit* is what a search matches in one field: a document (``child`` is -1) or, in a nested field, one person in a
document (``child`` is the array index). A *posting* records a term's frequency ``tf`` in a unit of length ``dl``.
Postings are computed row by row, without a shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import distinct_values
from cinefold.functions.documents import field_values
from cinefold.functions.text import Analyzer
from cinefold.schemas import NESTED_FIELDS, SEARCH_FIELDS, TEXT_FIELDS
from cinefold.sources.scratch import materialize
from cinefold.sources.tables import repartition_by_size, repartition_if_small

WHOLE_DOCUMENT = -1
POSTING_KEY = ("field", "term", "id", "child")
# Target number of postings, old and new combined, per task when diffing.
POSTINGS_PER_TASK = 500_000


def _extract_index_units(
    documents: DataFrame, fields: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return one row per unit, with its document's ``key`` columns, ``field``, ``child`` and ``values`` array."""

    def build_field_units(name: str) -> Column:
        def build_unit(child: Column, values: Column) -> Column:
            return F.struct(
                F.lit(name).alias("field"), child.alias("child"), values.alias("values")
            )

        if name in NESTED_FIELDS:
            return F.transform(
                F.coalesce(field_values(name), F.array()),
                lambda x, i: build_unit(i, F.array(x)),
            )
        return F.array(build_unit(F.lit(WHOLE_DOCUMENT), field_values(name)))

    return documents.select(*key, F.inline(F.concat(*map(build_field_units, fields))))


def _build_text_postings(units: DataFrame, analyzer: Analyzer) -> DataFrame:
    # With a plain ``posexplode``, Spark may add a filter for empty arrays that analyses every text a second time.
    return (
        units.withColumn("counted", analyzer.term_counts(F.array_join("values", " ")))
        .select("*", F.posexplode_outer("counted.terms").alias("at", "term"))
        .filter(F.col("term").isNotNull())
        .withColumns(
            {"tf": F.col("counted.counts")[F.col("at")], "dl": F.col("counted.total")}
        )
    )


def _build_keyword_postings(units: DataFrame) -> DataFrame:
    keywords = units.withColumn("values", distinct_values("values"))
    return keywords.withColumn("term", F.explode("values")).withColumns(
        {"tf": F.lit(1).cast("long"), "dl": F.size("values").cast("long")}
    )


def build_postings(
    documents: DataFrame,
    analyzer: Analyzer,
    fields: Collection[str] = tuple(SEARCH_FIELDS),
    key: Sequence[str] = ("id",),
    is_spread: bool = False,
) -> DataFrame:
    """Build a ``(field, term, id, child, tf, dl)`` posting for every term of every unit in the given fields.

    The values of a text field are analysed together. Each distinct value of a keyword field is one verbatim term.
    If ``id`` alone is not unique, ``key`` names the columns that identify a document instead.
    ``is_spread`` indicates that the caller has already repartitioned the documents.
    """
    posting_dfs = []
    if text_fields := [name for name in fields if name in TEXT_FIELDS]:
        partitioned = (
            documents if is_spread else repartition_if_small(documents, key[0])
        )
        posting_dfs.append(
            _build_text_postings(
                _extract_index_units(partitioned, text_fields, key), analyzer
            )
        )
    if keyword_fields := [name for name in fields if name not in TEXT_FIELDS]:
        posting_dfs.append(
            _build_keyword_postings(
                _extract_index_units(documents, keyword_fields, key)
            )
        )
    return reduce(
        DataFrame.union,
        (df.select("field", "term", *key, "child", "tf", "dl") for df in posting_dfs),
    )


def term_statistics(postings: DataFrame) -> DataFrame:
    """Compute ``df`` (units containing the term) and ``total_tf`` (total occurrences) per field and term."""
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def field_totals(postings: DataFrame) -> DataFrame:
    """Count the non-empty ``units`` and their ``total_terms`` per field.

    Each unit of length ``dl`` contributes ``dl`` terms, so dividing gives the unit count without a ``distinct`` on ids.
    """
    by_length = postings.groupBy("field", "dl").agg(F.sum("tf").alias("terms"))
    return by_length.groupBy("field").agg(
        F.sum(F.expr("terms div dl")).alias("units"),
        F.sum("terms").alias("total_terms"),
    )


def idf(units: Column, df: Column) -> Column:
    """Return the BM25 inverse document frequency of a term that occurs in ``df`` of a field's ``units``."""
    return F.log(1 + (units - df + 0.5) / (df + 0.5))


def build_term_dictionary(postings: DataFrame) -> DataFrame:
    """Return every indexed term with its frequencies and IDF."""
    is_nested = F.col("field").isin(*NESTED_FIELDS)
    # Only nested fields can have multiple postings for the same document and term.
    per_document = (
        postings.filter(is_nested)
        .groupBy("field", "term", "id")
        .agg(F.count("*").alias("holders"), F.sum("tf").alias("tf"))
        .unionByName(
            postings.filter(~is_nested).select(
                "field", "term", "id", F.lit(1).alias("holders"), "tf"
            )
        )
    )
    terms = per_document.groupBy("field", "term").agg(
        F.sum("holders").alias("df"),
        F.count("*").alias("documents"),
        F.sum("tf").alias("total_tf"),
    )
    idf_weight = idf(F.col("units"), F.col("df")).alias("idf")
    return with_field_totals(terms, field_totals(postings)).select(
        *terms.columns, idf_weight
    )


def with_field_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each row to its field's totals. These have one row per declared field, so they are safe to broadcast."""
    return df.join(F.broadcast(totals), "field")


def compute_field_statistics(postings: DataFrame) -> DataFrame:
    """Compute each field's unit count, vocabulary size, and the length statistics used for ranking."""
    field_stats = postings.groupBy("field").agg(
        F.count_distinct("term").alias("distinct_terms"), F.max("dl").alias("max_dl")
    )
    mean_length = (F.col("total_terms") / F.col("units")).alias("avgdl")
    return with_field_totals(field_stats, field_totals(postings)).select(
        "field", "units", "distinct_terms", "total_terms", mean_length, "max_dl"
    )


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return postings whose ``tf`` changed, as ``old_tf`` and ``new_tf``. A missing posting counts as 0."""
    before = old.select(
        *POSTING_KEY, F.col("tf").alias("old_tf"), F.lit(0).alias("new_tf")
    )
    after = new.select(
        *POSTING_KEY, F.lit(0).alias("old_tf"), F.col("tf").alias("new_tf")
    )
    combined = before.unionByName(after)
    # Keys are unique within each input, so map-side aggregation would fill task memory without reducing the shuffle.
    return (
        repartition_by_size(combined, combined.count(), POSTINGS_PER_TASK, "id")
        .groupBy(*POSTING_KEY)
        .agg(F.sum("old_tf").alias("old_tf"), F.sum("new_tf").alias("new_tf"))
        .filter(F.col("old_tf") != F.col("new_tf"))
    )


@dataclass(frozen=True)
class SearchIndex:
    """The inputs to a search: postings, term and field statistics, all document ids, and the analyzer.

    ``is_stored`` indicates that the index covers every field and that its files are sorted by term.
    """

    analyzer: Analyzer
    postings: DataFrame
    terms: DataFrame
    fields: DataFrame
    document_ids: DataFrame
    is_stored: bool = False

    @classmethod
    def of_terms(
        cls,
        documents: DataFrame,
        analyzer: Analyzer,
        terms: DataFrame,
        fields: Collection[str],
        whole_fields: Collection[str] = (),
    ) -> "SearchIndex":
        """Build a temporary index of the given ``(field, term)`` rows in ``fields`` and all terms in ``whole_fields``.

        The documents are analysed once. All other postings are pre-aggregated by field and length, which is enough
        for :func:`field_totals`, so they are not shuffled or stored individually.
        """
        postings = build_postings(
            documents, analyzer, sorted({*fields, *whole_fields}) or ["id"]
        )
        if set(fields) - set(whole_fields):
            flagged = postings.join(
                terms.distinct().withColumn("wanted", F.lit(True)),
                ["field", "term"],
                "left",
            )
            is_requested = F.col("wanted") | F.col("field").isin(list(whole_fields))
            masked_cols = (
                F.when(is_requested, F.col(column)).alias(column)
                for column in ("term", "id", "child")
            )
            postings = flagged.groupBy("field", *masked_cols, "dl").agg(
                F.sum("tf").alias("tf")
            )
        materialized = materialize(postings)
        requested = materialized.filter(F.col("term").isNotNull())
        return cls(
            analyzer,
            requested,
            term_statistics(requested),
            field_totals(materialized),
            documents.select("id"),
        )

    def document_count(self) -> int:
        """Return the number of indexed documents. A stored index reads it from its field statistics."""
        if not self.is_stored:
            return self.document_ids.count()
        return sum(
            row.units for row in self.fields.filter(F.col("field") == "id").collect()
        )
