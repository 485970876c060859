"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group regardless of its size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import Analyzer, tokens
from cinefold.functions.timestamps import utc_date
from cinefold.operators.browse import explode_genres
from cinefold.operators.changes import join_to_films
from cinefold.operators.denormalize import filter_by_foreign_key
from cinefold.operators.notices import EDITED_ROW_KEY, lag_micros
from cinefold.schemas import PERSON_LISTS
from cinefold.sources.tables import repartition_if_small

# HyperLogLog with 2**14 registers has a standard error of 0.8%, and is nearly exact at low cardinalities.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
SKETCH_MERGE_GROUPS = 512


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def estimate_genre_cardinalities(documents: DataFrame) -> DataFrame:
    """Estimate distinct titles, directors, actors and writers per genre, along with the exact ``doc_count``."""
    arrays = {
        "titles": F.array("title"),
        **{column: F.col(column)["id"] for column in PERSON_LISTS},
    }
    # Zip the arrays and explode them together. The title guarantees every document a row at position 0.
    return (
        repartition_if_small(documents, "id")
        .select(
            explode_genres(),
            *(
                F.coalesce(values, F.array()).alias(name)
                for name, values in arrays.items()
            ),
        )
        .select("genre", F.posexplode(F.arrays_zip(*arrays)).alias("line_no", "line"))
        .groupBy("genre")
        .agg(
            F.count_if(F.col("line_no") == 0).alias("doc_count"),
            *(
                F.hll_sketch_estimate(_build_hll_sketch(f"line.{name}")).alias(name)
                for name in arrays
            ),
        )
    )


def find_frequent_tokens(
    documents: DataFrame, analyzer: Analyzer, min_share: float = 0.0015
) -> DataFrame:
    """Find tokens that make up at least ``min_share`` of all description tokens after stop word removal.

    Each task builds a frequent-items sketch whose count error is under a fifth of ``min_share``. The sketches
    are merged in two stages, so that no single task receives all of them.
    """
    max_items = ceil(20 / min_share)
    tokens_df = repartition_if_small(documents, "id").select(
        F.explode(tokens("description")).alias("token")
    )
    # Group the final merge by a constant to handle empty input: combining zero sketches raises an error.
    sketch = (
        tokens_df.filter(~analyzer.is_stop_word(F.col("token")))
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {max_items})").alias("sketch"),
            F.count("*").alias("tokens"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
            F.sum("tokens").alias("total_tokens"),
        )
    )
    top_tokens = F.expr(f"approx_top_k_estimate(sketch, {ceil(2 / min_share)})")
    counts = sketch.select(
        F.inline(top_tokens).alias("token", "occurrences"), "total_tokens"
    )
    return counts.filter(F.col("occurrences") >= min_share * F.col("total_tokens"))


def estimate_daily_refresh_sizes(
    notices: DataFrame, films: DataFrame, genre_links: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return the exact number of ``notices`` and the estimated number of affected ``films`` per UTC arrival date.

    The films affected by each edited row are sketched once and the sketches are unioned per day, so a genre that is
    edited daily is joined to its links only once.
    """
    dated_notices = notices.withColumn("received_date", utc_date("received_at"))
    affected = join_to_films(
        notices.select(*EDITED_ROW_KEY).distinct(), genre_links, credits
    )
    sketches = (
        filter_by_foreign_key(affected, "film_work_id", films)
        .groupBy(*EDITED_ROW_KEY)
        .agg(_build_hll_sketch("film_work_id").alias("hll"))
    )
    film_counts = (
        dated_notices.select("received_date", *EDITED_ROW_KEY)
        .distinct()
        .join(sketches, EDITED_ROW_KEY)
        .groupBy("received_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("hll")).alias("films"))
    )
    notice_counts = dated_notices.groupBy("received_date").agg(
        F.count_distinct("notice_id").alias("notices")
    )
    return notice_counts.join(film_counts, "received_date", "left").fillna({"films": 0})


def estimate_lag_percentiles(
    notices: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``lag_micros`` per source and ``percentile``, with the exact count of ``notices`` with an edit time."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        notices.filter(F.col("modified").isNotNull())
        .select("notice_id", "source", lag_micros().alias("lag"))
        .distinct()
        .groupBy("source")
        .agg(
            F.count("*").alias("notices"),
            F.percentile_approx("lag", quantiles, PERCENTILE_ACCURACY).alias("lags"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lags")).alias(
                "percentile", "lag_micros"
            ),
        )
        .select("source", "percentile", "notices", "lag_micros")
    )
