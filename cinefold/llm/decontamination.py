"""Benchmark decontamination: use a positional index to find training documents that quote benchmark items.

Null and empty texts have no words, so they never match, either as documents or as items. Texts are searched in full,
regardless of length. Every document row gets its own result, even if its id is null or duplicated. Items that share an
id count as one; an item with a null id still matches words but is not listed. An empty benchmark flags no documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm.phrase_index import build_index, find_phrases, indexed_documents
from cinefold.llm.rows import select_id_and_text, row_key, unique_column_name
from cinefold.sources.scratch import new_scratch_path

DEFAULT_WINDOW_SIZE = 10


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def make_state(total: Column, max_end: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "total"
    ]


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    slop: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Measure each indexed document's overlap with the ``(item_id, text)`` items in ``benchmark``.

    Returns the document id, ``n_words``, the word ``spans`` that match a window of an item, ``n_hit`` (the number of
    words covered), ``item_ids`` as sorted strings, and ``contaminated``. The index can be reused across benchmarks.
    """
    matches = find_phrases(
        index, select_id_and_text(benchmark, "item_id", "text"), window, slop
    )
    hits = matches.groupBy("segment", "first").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("query_id")).alias("item_ids"),
    )
    return (
        indexed_documents(index)
        .join(hits, ["segment", "first"], "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.coalesce(_count_covered_words(F.col("spans")), F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that match a window of any benchmark item, preserving all columns."""
    join_key = unique_column_name(documents, "key")
    keyed_df = documents.withColumn(join_key, row_key(id_column, text_column))
    index = build_index(
        keyed_df,
        new_scratch_path(documents.sparkSession, "phrases"),
        join_key,
        text_column,
    )
    matches = find_phrases(
        index, select_id_and_text(benchmark, "item_id", "text"), window, slop
    )
    return keyed_df.join(
        matches.select(F.col("id").alias(join_key)), join_key, "left_anti"
    ).drop(join_key)
