"""Near-duplicate document detection using HyperMinHash, with verification against the full shingle sets.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates are never paired.
2. LSH banding of the registers assigns nodes to buckets. Each member is compared only with its bucket's pivot, the
   member with the highest centrality.
3. A bucket is resolved if all its non-pivot members end up in one group. Members of unresolved buckets go through the
   exact search in :mod:`cinefold.llm.prefix_filter`, so no bucket is truncated or expanded into all its pairs.

Candidate pairs are filtered by their collision-corrected Jaccard estimate before their full sets are compared. Join
keys are salted so that the pivot of a large group does not cause skew.

Null texts and texts without words never match. Long texts are not truncated. The threshold is inclusive. Every row is
assigned a group, even if its id is duplicated or null; null ids sort last. Only the id and text columns are read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm import batches as arrays
from cinefold.llm import hyperminhash
from cinefold.llm.prefix_filter import find_cross_group_candidates
from cinefold.llm.rows import (
    select_id_and_text,
    row_key,
    get_column_type,
    unique_column_name,
)
from cinefold.operators.components import (
    label_connected_components,
    relabel_nodes,
    to_undirected_edges,
)
from cinefold.sources.scratch import materialize, materialize_if_nonempty

# Approximate maximum number of pairs joined to a node's registers or shingles per salted join key.
PAIRS_PER_KEY = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no bucket; more similar pairs are
    missed far less often. Candidates estimated more than ``deviations`` standard errors below the threshold are pruned.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-5
    deviations: float = 6.0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a ratio of integers."""
        return Fraction(self.threshold).limit_denominator()


def _decode_registers(registers: pa.Array) -> np.ndarray:
    return (
        arrays.get_bytes_and_offsets(registers)[0]
        .view("<u2")
        .reshape(-1, hyperminhash.NUM_BUCKETS)
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` and ``id`` with the ``size``, ``fingerprint`` and ``registers`` of its shingle set."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingle_sets = hyperminhash.build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            row_offsets = np.arange(len(batch) + 1) * hyperminhash.NUM_BUCKETS
            registers = arrays.to_binary_array(
                hyperminhash.compute_registers(shingle_sets).ravel(), row_offsets
            )
            columns = [
                batch["key"],
                batch["id"],
                np.diff(shingle_sets.offsets),
                shingle_sets.fingerprints(),
                registers,
            ]
            yield pa.record_batch(
                columns, ["key", "id", "size", "fingerprint", "registers"]
            )

    schema = f"key string, id {get_column_type(texts, 'id')}, size long, fingerprint binary, registers binary"
    fingerprint_or_key = F.when(F.col("size") > 0, F.col("fingerprint")).otherwise(
        F.col("key").cast("binary")
    )
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "fingerprint", fingerprint_or_key
    )


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's node ``count`` for LSH buckets with more than one node."""
    band_width = hyperminhash.registers_per_band(
        similarity.threshold, similarity.miss_rate
    )

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hyperminhash.band_keys(
                _decode_registers(batch["registers"]), band_width
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * keys.shape[1], keys.ravel()
            )
            yield pa.record_batch({"node": batch["node"], "buckets": buckets})

    banded = (
        nodes.filter("size > 0")
        .select("node", "registers")
        .mapInArrow(assign_buckets, "node long, buckets array<long>")
    )
    members = materialize(banded).select(F.explode("buckets").alias("bucket"), "node")
    return members.join(
        materialize(members.groupBy("bucket").count().filter("count > 1")), "bucket"
    )


def _with_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``size``, ``registers`` and the full ``shingles``, recomputed for the given nodes only."""

    def add_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            hashes, offsets = hyperminhash.build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    node_texts = nodes.select("first.key", "node", "size", "registers").join(
        texts.select("key", "text"), "key"
    )
    schema = "node long, size long, registers binary, shingles array<long>"
    return (
        node_texts.drop("key").dropDuplicates(["node"]).mapInArrow(add_shingles, schema)
    )


def salt_skewed_nodes(
    pairs: DataFrame, shingle_sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return distinct pairs salted with ``node_part`` and ``neighbour_part``, and their sets replicated per ``node_part``.

    Adaptive query execution cannot handle this skew: it uses pre-join byte sizes, and pairs are tiny until joined.
    """
    pairs = materialize(to_undirected_edges(pairs))
    endpoints = pairs.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).groupBy("node")
    salt_counts = materialize(
        endpoints.agg(F.ceil(F.count("*") / PAIRS_PER_KEY).alias("parts"))
    )
    skewed_nodes = salt_counts.filter("parts > 1")
    salt = F.zeroifnull(F.pmod(F.xxhash64("node", "neighbour"), "parts"))
    for side in ("node", "neighbour"):
        pairs = (
            pairs.join(skewed_nodes.toDF(side, "parts"), side, "left")
            .withColumn(f"{side}_part", salt)
            .drop("parts")
        )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return pairs, shingle_sets.join(salt_counts, "node").withColumn(
        "node_part", all_salts
    ).drop("parts")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold. Full shingle sets are joined only to pairs that pass the sketch filter."""
    pairs, shingle_sets = salt_skewed_nodes(pairs, shingle_sets)
    join_keys = pairs.columns

    def join_both_sides(edges: DataFrame, column: str) -> DataFrame:
        # Both joins reuse this shuffle, which spreads a node's salted keys across partitions even if the pairs are broadcast.
        node_sets = shingle_sets.select(
            "node", "node_part", "size", column
        ).repartition("node", "node_part")
        neighbour_sets = node_sets.toDF(
            "neighbour", "neighbour_part", "other_size", "other"
        )
        return edges.join(node_sets, ["node", "node_part"]).join(
            neighbour_sets, ["neighbour", "neighbour_part"]
        )

    def filter_by_estimate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = (
                _decode_registers(batch[column]) for column in ("registers", "other")
            )
            sizes = (batch[column].to_numpy() for column in ("size", "other_size"))
            estimate, num_filled = hyperminhash.estimate_jaccard(*sketches, *sizes)
            std_error = (
                np.sqrt(similarity.threshold * (1 - similarity.threshold) / num_filled)
                + 1 / num_filled
            )
            is_candidate = (
                estimate >= similarity.threshold - similarity.deviations * std_error
            )
            yield batch.select(join_keys).filter(is_candidate)

    candidates = join_both_sides(pairs, "registers").mapInArrow(
        filter_by_estimate, pairs.schema
    )
    overlap = F.size(F.array_intersect("shingles", "other")).cast("long")
    numerator, denominator = similarity.ratio.as_integer_ratio()
    meets_threshold = overlap * (denominator + numerator) >= numerator * (
        F.col("size") + F.col("other_size")
    )
    return (
        join_both_sides(candidates, "shingles")
        .filter(meets_threshold)
        .select("node", "neighbour")
    )


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return relabel_nodes(df.withColumn("label", F.col("node")), "label", labels)


def _compute_group_labels(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, label)`` for every node that matches at least one other node."""
    members = materialize(_bucket_members(nodes, similarity))
    # Choose pivots by centrality: an original shares more buckets with its variants than they do with each other.
    centrality = materialize(
        members.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
    pivots = members.join(centrality, "node").groupBy("bucket")
    pivots = pivots.agg(F.max(F.struct("centrality", "node"))["node"].alias("pivot"))
    pivot_pairs = materialize(
        members.join(materialize(pivots), "bucket")
        .filter("node != pivot")
        .drop("count")
    )
    shingle_sets = materialize(
        _with_shingles(nodes.join(centrality, "node", "left_semi"), texts, similarity)
    )
    labels = label_connected_components(
        _verify_pairs(pivot_pairs.select("pivot", "node"), shingle_sets, similarity)
    )

    labelled = materialize(_with_labels(pivot_pairs.select("bucket", "node"), labels))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    if (mixed_buckets := materialize_if_nonempty(mixed_buckets)) is None:
        return labels
    unresolved = (
        labelled.join(mixed_buckets, "bucket", "left_semi")
        .select("node", "label")
        .distinct()
    )
    pairs = find_cross_group_candidates(
        materialize(shingle_sets.drop("registers").join(unresolved, "node")),
        similarity.ratio,
    )
    if (pairs := materialize_if_nonempty(to_undirected_edges(pairs))) is None:
        return labels
    return label_connected_components(
        labels.union(_verify_pairs(pairs, shingle_sets, similarity))
    )


def _build_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row sketches, each fingerprint's group ``label``, and each group's representative row as ``first``."""
    texts = texts.withColumn("key", row_key("id", "text"))
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = sketches.groupBy("fingerprint", "size").agg(
        F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "key")).alias("first"),
        F.first("registers").alias("registers"),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    labels = _compute_group_labels(nodes, texts, similarity)
    labelled = materialize(
        _with_labels(nodes.select("node", "fingerprint", "first"), labels)
    )
    representatives = materialize(
        labelled.groupBy("label").agg(F.min("first").alias("first"))
    )
    return sketches, labelled.select("fingerprint", "label"), representatives


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` (whether it has that id)."""
    sketches, labels, representatives = _build_duplicate_groups(
        select_id_and_text(documents, id_column, text_column), similarity
    )
    return sketches.join(labels.join(representatives, "label"), "fingerprint").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    *_, representatives = _build_duplicate_groups(
        select_id_and_text(documents, id_column, text_column), similarity
    )
    join_key = unique_column_name(documents, "key")
    deduplicated = documents.withColumn(
        join_key, row_key(id_column, text_column)
    ).dropDuplicates([join_key])
    return deduplicated.join(
        representatives.select(F.col("first.key").alias(join_key)),
        join_key,
        "left_semi",
    ).drop(join_key)
