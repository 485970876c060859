"""Exact top-k targets of one- and two-hop random walks between terms, computed without enumerating every path.

Transitions are written twice, partitioned into blocks by source term and by target term, and a task reads one block of
each. All paths between two terms fall in a single block pair, so neither paths nor copies of blocks are shuffled.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.ranking import top_k
from cinefold.sources.scratch import materialize, new_scratch_path

# Approximate sizes that bound task memory: a task holds two blocks of transitions and one chunk of paths at a time.
TRANSITIONS_PER_BLOCK = 1_000_000
PATHS_AT_ONCE = 250_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``[start, stop)`` ranges, returning the range index and the value of each element."""
    range_idx = np.repeat(np.arange(len(starts)), stops - starts)
    return range_idx, (stops - np.cumsum(stops - starts))[range_idx] + np.arange(
        len(range_idx)
    )


def _iter_chunk_bounds(path_counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` bounds that split the items into chunks of about ``PATHS_AT_ONCE`` paths."""
    chunk_ids = (np.cumsum(path_counts) - path_counts) // PATHS_AT_ONCE
    return pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(path_counts)])


def _encode_terms(terms: pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(terms, vocabulary).to_numpy().astype(np.int64)


class _SecondHopBlock:
    """A block of transitions sorted by source term, then by descending probability."""

    def __init__(self, transitions: pa.Table):
        self.vias = pc.unique(transitions["term"])
        self.targets = pc.unique(transitions["related_term"])
        via = _encode_terms(transitions["term"], self.vias)
        prob = transitions["chance"].to_numpy()
        prob_order = np.argsort(-prob)
        self._negated = -prob[prob_order]
        self._ranked = np.sort(
            via[prob_order] * len(transitions) + np.arange(len(transitions))
        )
        order = prob_order[self._ranked % len(transitions)]
        self.offsets = np.append(0, np.cumsum(np.bincount(via)))
        self.target = _encode_terms(transitions["related_term"], self.targets)[order]
        self.chance = prob[order]
        pair_keys = self.target * len(self.vias) + via[order]
        self._by_ends = np.argsort(pair_keys)
        self._ends = pair_keys[self._by_ends]

    def first_below(self, via: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Return, for each ``via``, the offset at which its transitions with probability below ``chance`` begin."""
        cutoff_rank = np.searchsorted(self._negated, -chance, "right")
        return np.searchsorted(self._ranked, via * len(self._ranked) + cutoff_rank)

    def find(self, via: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Return the index of the transition from each ``via`` to its ``target``, or -1 if there is none."""
        lookup_keys = target * len(self.vias) + via
        positions = np.searchsorted(self._ends[:-1], lookup_keys)
        return np.where(
            self._ends[positions] == lookup_keys, self._by_ends[positions], -1
        )


def _score_top_targets(
    first: pa.Table,
    lower_bounds: pa.Table,
    second: _SecondHopBlock,
    per_term: int,
    margin: float,
) -> Iterator[pa.RecordBatch]:
    """Yield total path probabilities for targets that may be within ``margin`` of a term's top ``per_term``.

    High-probability paths are summed first. The cutoff is chosen so that the deferred paths add less than half of the
    term's lower bound to any target. They are then looked up and added only for targets that could still qualify.
    """
    first = first.filter(pc.is_in(first["related_term"], second.vias))
    terms = pc.unique(first["term"])
    term = _encode_terms(first["term"], terms)
    via = _encode_terms(first["related_term"], second.vias)
    order = np.argsort(term * len(second.vias) + via)
    term = term[order]
    via = via[order]
    prob = first["chance"].to_numpy()[order]
    threshold = (
        lower_bounds["floor"]
        .take(pc.index_in(terms, lower_bounds["term"].combine_chunks()))
        .to_numpy()
        - margin
    )
    self_target = pc.index_in(terms, second.targets).fill_null(-1).to_numpy()

    # Over a term's transitions, ``prob`` and ``1 / degree`` each sum to at most one.
    error_budget = threshold[term] * (prob + 1 / np.bincount(term)[term]) / 4
    offsets = second.offsets[via]
    cutoffs = second.first_below(via, error_budget / prob)
    deferred = np.flatnonzero(cutoffs < second.offsets[via + 1])
    deferred_offsets = np.searchsorted(term[deferred], np.arange(len(terms) + 1))
    max_residual = np.bincount(
        term[deferred], prob[deferred] * second.chance[cutoffs[deferred]], len(terms)
    )

    for bounds in _iter_chunk_bounds(np.bincount(term, cutoffs - offsets)):
        chunk = slice(*np.searchsorted(term, bounds))
        hop1, hop2 = _expand_ranges(offsets[chunk], cutoffs[chunk])
        pair_keys, pair_idx = np.unique(
            term[chunk][hop1] * len(second.targets) + second.target[hop2],
            return_inverse=True,
        )
        score = np.bincount(pair_idx, prob[chunk][hop1] * second.chance[hop2]).astype(
            float
        )
        source, target = np.divmod(pair_keys, len(second.targets))

        selected = np.flatnonzero(
            (score + max_residual[source] >= threshold[source])
            & (target != self_target[source])
        )
        selected = selected[np.lexsort((-score[selected], source[selected]))]
        kth_best = selected[
            np.arange(len(selected))
            - np.searchsorted(source[selected], source[selected])
            == per_term - 1
        ]
        np.maximum.at(threshold, source[kth_best], score[kth_best] - margin)
        selected = selected[
            score[selected] + max_residual[source[selected]]
            >= threshold[source[selected]]
        ]
        source = source[selected]
        target = target[selected]
        score = score[selected]

        for low, high in _iter_chunk_bounds(
            deferred_offsets[source + 1] - deferred_offsets[source]
        ):
            candidate, positions = _expand_ranges(
                deferred_offsets[source[low:high]],
                deferred_offsets[source[low:high] + 1],
            )
            hop1 = deferred[positions]
            hop2 = second.find(via[hop1], target[low + candidate])
            is_deferred = hop2 >= cutoffs[hop1]
            np.add.at(
                score,
                low + candidate[is_deferred],
                prob[hop1[is_deferred]] * second.chance[hop2[is_deferred]],
            )
        selected = score >= threshold[source]
        term_columns = {
            "term": terms.take(source[selected]),
            "related_term": second.targets.take(target[selected]),
        }
        yield pa.record_batch(term_columns | {"chance": score[selected]})


def _write_blocks(df: DataFrame, term: str, num_blocks: int) -> tuple[str, DataFrame]:
    """Write ``df`` hash-partitioned on the column named by ``term``. Return the root path and the data read back."""
    path = new_scratch_path(df.sparkSession, "blocks")
    df = df.withColumn("block", F.pmod(F.xxhash64(term), num_blocks).cast("int"))
    partitioned = df.repartitionById(num_blocks, "block").sortWithinPartitions(
        "block", "term"
    )
    partitioned.write.parquet(path, partitionBy="block", compression="zstd")
    return path, df.sparkSession.read.schema(df.schema).parquet(path)


def _read_block(path: str, block: int) -> pa.Table:
    return pq.read_table(
        f"{path.removeprefix('file:')}/block={block}",
        partitioning=None,
        use_threads=False,
    )


def _compute_lower_bounds(transitions: DataFrame, per_term: int) -> DataFrame:
    """Compute each term's ``floor``: a probability that ``per_term`` targets each reach by a single path, or zero."""
    top_transitions = materialize(
        top_k(transitions, ["term"], [F.desc("chance")], max(per_term, 1), "place")
    )
    is_kth = F.col("place") == per_term
    second_hops = top_transitions.filter(is_kth).select(
        F.col("term").alias("related_term"), F.col("chance").alias("onward")
    )
    bound = F.col("chance") * F.when(is_kth, 1.0).otherwise(F.zeroifnull("onward"))
    return (
        top_transitions.join(second_hops, "related_term", "left")
        .groupBy("term")
        .agg(F.max(bound).alias("floor"))
    )


def find_top_walk_targets(
    transitions: DataFrame, per_term: int, margin: float, num_blocks: int
) -> DataFrame:
    """Find each term's top candidates, with the total probability (``chance``) of reaching them in one or two hops.

    ``transitions`` is ``(term, related_term, chance)``, with no self-loops and probabilities that sum to one per term.
    The result includes each term's ``per_term`` most probable other terms, plus all within ``margin`` of the last one.
    """
    by_source_path, first_hops = _write_blocks(transitions, "term", num_blocks)
    transitions = first_hops.drop("block")
    lower_bounds_path, _ = _write_blocks(
        _compute_lower_bounds(transitions, per_term), "term", num_blocks
    )
    # Model a one-hop walk as a two-hop path whose second hop is a self-loop.
    self_loops = (
        transitions.select("related_term")
        .distinct()
        .select("related_term", "related_term", F.lit(1.0))
    )
    by_target_path, second_hops = _write_blocks(
        transitions.union(self_loops), "related_term", num_blocks
    )

    def score_block_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair_id in batch["id"].to_pylist():
                src_block = src_blocks[pair_id // len(dst_blocks)]
                dst_block = dst_blocks[pair_id % len(dst_blocks)]
                second_hop_block = _SecondHopBlock(
                    _read_block(by_target_path, dst_block)
                )
                source_tables = _read_block(by_source_path, src_block), _read_block(
                    lower_bounds_path, src_block
                )
                yield from _score_top_targets(
                    *source_tables, second_hop_block, per_term, margin
                )
        pa.default_memory_pool().release_unused()

    src_blocks, dst_blocks = (
        [row.block for row in df.select("block").distinct().collect()]
        for df in (first_hops, second_hops)
    )
    block_pairs = transitions.sparkSession.range(
        len(src_blocks) * len(dst_blocks), numPartitions=num_blocks**2
    )
    return block_pairs.mapInArrow(
        score_block_pairs, "term string, related_term string, chance double"
    )
