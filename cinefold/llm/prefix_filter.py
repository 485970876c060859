"""Exact set similarity search across groups, for nodes that locality-sensitive hashing leaves unresolved.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
With shingles sorted by ascending frequency, two sets can overlap only in their first shared shingle and those after it.
Boilerplate shared by thousands of otherwise different texts therefore sorts last and generates no candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.sources.scratch import materialize

# Approximate maximum number of postings that one posting is joined with per join key.
POSTINGS_PER_BLOCK = 256


def _prefix_postings(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return postings that can be a matching pair's first shared shingle, with the other set's maximum size as ``reach``."""
    postings = shingle_sets.select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    spans_groups = F.min("label") < F.max("label")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.when(spans_groups, F.count("*")).alias("frequency"))
        .dropna()
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle"))
        .cast("long")
    )
    numerator, denominator = threshold.as_integer_ratio()
    return materialize(
        postings.join(materialize(shared_shingles), "shingle")
        .withColumn("rest", suffix_length)
        .filter(F.col("rest") * denominator >= F.col("size") * numerator)
        .select(
            "shingle",
            "node",
            "label",
            "size",
            F.expr(f"rest * {denominator + numerator} div {numerator} - size").alias(
                "reach"
            ),
        )
    )


def find_cross_group_candidates(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of nodes with different labels, including every such pair that meets the Jaccard threshold.

    ``shingle_sets`` has columns ``node``, ``label``, ``size`` and ``shingles``. The smaller set of a matching pair must
    satisfy ``size <= reach``, which few postings do. For each shingle, the group with the most such postings (the main
    group) is never self-joined, so the cost of a large group of near duplicates is linear in its size.
    """
    prefixes = _prefix_postings(shingle_sets, threshold)
    can_be_smaller = F.col("size") <= F.col("reach")
    shingle_stats = (
        prefixes.filter(can_be_smaller)
        .groupBy("shingle", "label")
        .agg(
            F.count("*").alias("count"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.max_by("label", "count").alias("main_label"),
            F.ceil(F.max("count") / POSTINGS_PER_BLOCK).alias("main_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / POSTINGS_PER_BLOCK).alias(
                "other_blocks"
            ),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    postings = prefixes.join(materialize(shingle_stats), "shingle")
    postings = postings.filter(
        (F.col("size") <= F.col("most_reach")) & (F.col("reach") >= F.col("least_size"))
    )

    # The other groups' blocks are numbered first, and postings in the main group probe only those blocks.
    in_main_group = F.col("label") == F.col("main_label")
    block_id = F.when(
        in_main_group, F.col("other_blocks") + F.pmod(F.hash("node"), "main_blocks")
    )
    block_id = block_id.otherwise(F.pmod(F.hash("node"), "other_blocks"))
    num_probe_blocks = F.col("other_blocks") + F.when(in_main_group, 0).otherwise(
        F.col("main_blocks")
    )
    posting = F.struct("node", "label", "size", "reach")
    smaller = postings.filter(can_be_smaller).select(
        "shingle", block_id.alias("block"), posting.alias("a")
    )
    larger = postings.filter(num_probe_blocks > 0).select(
        "shingle",
        F.explode(F.sequence(F.lit(0), num_probe_blocks - 1)).alias("block"),
        posting.alias("b"),
    )
    return (
        smaller.join(larger, ["shingle", "block"])
        .filter(
            "a.label != b.label AND b.size BETWEEN a.size AND a.reach AND a.size <= b.reach"
        )
        .select(F.col("a.node").alias("node"), F.col("b.node").alias("neighbour"))
    )
