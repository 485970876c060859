"""Expose a corpus's tokens at each stage of text analysis, for inspecting and tuning what gets indexed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import with_pushdown_barrier
from cinefold.functions.documents import field_values
from cinefold.functions.text import Analyzer, tokens
from cinefold.schemas import DOCUMENT, STRING, TEXT_FIELDS
from cinefold.sources.tables import repartition_if_small

SCALAR_FIELDS = [field.name for field in DOCUMENT if field.dataType == STRING]


def explode_text_values(documents: DataFrame) -> DataFrame:
    """Return ``(id, field, item, text)`` per text field value. ``item`` is the array index, or -1 for scalars."""
    values_by_field = F.map_from_arrays(
        F.lit(list(TEXT_FIELDS)), F.array(*map(field_values, TEXT_FIELDS))
    )
    return (
        repartition_if_small(documents, "id")
        .select("id", F.explode(values_by_field).alias("field", "values"))
        .select("id", "field", F.posexplode("values").alias("item", "text"))
        .withColumn(
            "item",
            F.when(F.col("field").isin(SCALAR_FIELDS), -1).otherwise(F.col("item")),
        )
    )


def tokenize(documents: DataFrame) -> DataFrame:
    """Return one row per token occurrence, with its zero-based position in the field value."""
    return explode_text_values(documents).select(
        "id", "field", "item", F.posexplode(tokens("text")).alias("token_no", "token")
    )


def remove_stop_words(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the tokens ``kept``, in order, and the number of stop words ``removed`` for each value with tokens."""
    return (
        explode_text_values(documents)
        .select(
            "id", "field", "item", with_pushdown_barrier(tokens("text")).alias("tokens")
        )
        .filter(F.size("tokens") > 0)
        .withColumn(
            "kept", F.filter("tokens", lambda token: ~analyzer.is_stop_word(token))
        )
        .select(
            "id",
            "field",
            "item",
            "kept",
            (F.size("tokens") - F.size("kept")).cast("long").alias("removed"),
        )
    )


def build_stemmed_vocabulary(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct token with its stemmed search term (null for stop words) and occurrence count."""
    vocabulary = (
        tokenize(documents).groupBy("token").agg(F.count("*").alias("occurrences"))
    )
    return vocabulary.select(
        "token", analyzer.stems(F.array("token"))[0].alias("term"), "occurrences"
    )
