"""A byte-level language model based on online logistic context mixing.

Follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each text is encoded as
UTF-8 bytes, with A-Z lowercased and an end marker appended. Every bit is predicted in four steps:

1. Each *predictor* counts the zeros and ones that followed the last few bytes and the bits of the current byte.
2. A *mixer* sums their log-odds, with weights gated by the bit position and the longest context's evidence.
3. An *adaptive probability map* refines the result, given the bits of the current byte.
4. A final mixer, reset for each text, learns online from that text's preceding blocks.

Spark counts all byte n-grams in the corpus, keeping exact counts per context. The counts grow with the corpus, so they
stay in a DataFrame. A bounded set of the most frequent contexts is broadcast, which removes the hot keys from the join
that looks up the rest. Learners train online on shards of the n-grams, and their weights are averaged. Neither the
model nor a text's score depends on the broadcast size or the input partitioning.

Null and empty texts are encoded as just the end marker. Long texts are scored in chunks, without truncation. Duplicate
rows are counted each time. A model fitted on empty input starts at eight bits per byte.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm import batches as arrays
from cinefold.sources.scratch import materialize

# This byte never occurs in valid UTF-8.
END_MARKER = 0xFF
PSEUDO_COUNT = 0.4
EVIDENCE_LEVELS = 8
NUM_GATES = 8 * EVIDENCE_LEVELS
# The probability map has a knot at every integer log-odds value in [-MAP_RANGE, MAP_RANGE].
MAP_RANGE = 12
NUM_KNOTS = 2 * MAP_RANGE + 2

# Maximum number of n-grams to broadcast, at 16 bytes each.
MAX_COMMON_NGRAMS = 2_500_000
NGRAMS_PER_LEARNER = 100_000
NGRAMS_PER_STEP = 512
NGRAM_BATCH_SIZE = 4096
# Chunk size for converting text to n-grams. Must be a multiple of BLOCK_BYTES.
STRETCH_BYTES = 2 << 20

# The final mixer is updated after every block. Texts of similar length are batched together.
BLOCK_BYTES = 256
LEARNING_RATE = 2e-4
MAX_STEP = 0.05
TEXT_BATCH_SIZE = 24


@dataclass(frozen=True)
class PredictorConfig:
    """One predictor per context length in ``orders``, which must be strictly increasing and at most 7."""

    orders: tuple[int, ...] = (1, 2, 3, 4)

    def __post_init__(self):
        if (
            list(self.orders) != sorted(set(self.orders) & set(range(8)))
            or not self.orders
        ):
            raise ValueError("orders must rise and lie between 0 and 7")


def _context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Build lookup keys from the ``order`` bytes before each n-gram's last byte.

    The bytes are reversed so contexts that share a suffix sort together. The low byte is reserved for the next byte.
    """
    return (ngrams >> np.uint64(8) & np.uint64((1 << 8 * order) - 1)).byteswap()


class _NextByteCounts(NamedTuple):
    """Sorted (context, next byte) ``keys`` for one context length, with their cumulative counts."""

    keys: np.ndarray
    sums: np.ndarray

    def holds(self, contexts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the context keys present in this table."""
        if not len(self.keys):
            return np.zeros(len(contexts), bool)
        return (
            self.keys.take(np.searchsorted(self.keys, contexts), mode="clip") ^ contexts
        ) < 256

    def counts(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each bit of the last byte. ``query_keys`` must be sorted and non-empty."""
        contexts = query_keys & ~np.uint64(255)
        first = np.searchsorted(self.keys, contexts[0])
        last = np.searchsorted(self.keys, query_keys[-1] | 255, "right")
        keys = self.keys[first:last]
        sums = self.sums[first : last + 1]
        low = sums[np.searchsorted(keys, contexts)]
        high = sums[np.searchsorted(keys, query_keys | 255, "right")]
        counts = np.empty((len(query_keys), 8, 2), np.float32)
        for bit_index, shift in enumerate(range(7, -1, -1)):
            prefix = query_keys >> shift
            middle = sums[np.searchsorted(keys, (prefix | 1) << shift)]
            counts[:, bit_index, 0], counts[:, bit_index, 1] = (
                middle - low,
                high - middle,
            )
            is_one = (prefix & 1).astype(bool)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts


# Lookup tables for a subset of a model's contexts, keyed by context length.
Counters = dict[int, _NextByteCounts]


def _build_counters(contexts: pa.Table, predictors: PredictorConfig) -> Counters:
    """Build lookup tables from the output of :func:`_aggregate_contexts`."""
    counters = {}
    for order in predictors.orders:
        order_rows = contexts.filter(
            pa.array(contexts["context"].to_numpy() >> 56 == order)
        )
        followers = pc.list_flatten(order_rows["followers"]).to_numpy().view(np.uint64)
        keys = _context_keys(
            order_rows["context"].to_numpy().view(np.uint64) << 8, order
        )
        keys = (
            np.repeat(keys, pc.list_value_length(order_rows["followers"]).to_numpy())
            | followers & 255
        )
        sort_indices = np.argsort(keys)
        counters[order] = _NextByteCounts(
            keys[sort_indices], arrays.lengths_to_offsets(followers[sort_indices] >> 8)
        )
    return counters


def _bit_counts(ngrams: np.ndarray, counter_sets: Sequence[Counters]) -> np.ndarray:
    """Look up the zero and one counts per n-gram, last-byte bit and predictor. Counter sets must not share contexts."""
    counts = []
    for order in counter_sets[0]:
        keys, inverse_indices = np.unique(
            _context_keys(ngrams, order) | ngrams & 255, return_inverse=True
        )
        key_counts = np.zeros((len(keys), 8, 2), np.float32)
        for counters in counter_sets:
            is_present = counters[order].holds(keys & ~np.uint64(255))
            if is_present.any():
                key_counts[is_present] = counters[order].counts(keys[is_present])
        # Gather each float32 pair as a single uint64, which is several times faster.
        counts.append(key_counts.view(np.uint64).take(inverse_indices, axis=0))
    return np.stack(counts, axis=2).view(np.float32)


def _find_rare_contexts(ngrams: np.ndarray, common_counters: Counters) -> np.ndarray:
    """Return the distinct contexts missing from ``common_counters``, encoded as in :func:`_aggregate_contexts`."""
    ngrams = pc.unique(ngrams >> 8).to_numpy() << 8
    rare_contexts = []
    for order, next_byte_counts in common_counters.items():
        keys = np.sort(_context_keys(ngrams, order))
        keys = keys[arrays.run_start_mask(keys)]
        rare_contexts.append(
            keys[~next_byte_counts.holds(keys)].byteswap().view(np.int64) | order << 56
        )
    return np.concatenate(rare_contexts)


def _bits(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bit of each n-gram's last byte, return the preceding bits (prefixed with a 1) and the bit itself."""
    prefixes = ((ngrams & np.uint64(255)).astype(np.int64)[:, None] | 256) >> np.arange(
        7, -1, -1
    )
    return prefixes >> 1, prefixes & 1


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of n-grams with text offsets. Each n-gram packs a byte and the ``order`` bytes before it."""
    data, offsets = arrays.get_bytes_and_offsets(texts)
    data = np.insert(
        arrays.lower_ascii(data), np.append(np.zeros(7, int), offsets[1:]), END_MARKER
    )
    offsets = offsets + np.arange(len(offsets))
    windows = np.ndarray(offsets[-1], ">u8", data, strides=(1,))
    for start in range(0, len(windows), STRETCH_BYTES):
        ngrams = windows[start : start + STRETCH_BYTES] & np.uint64(
            (1 << 8 * (order + 1)) - 1
        )
        for context_length in range(order):
            indices = offsets[:-1] + context_length - start
            ngrams[indices[(indices >= 0) & (indices < len(ngrams))]] &= np.uint64(
                (1 << 8 * (context_length + 1)) - 1
            )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


class _MixerOutput(NamedTuple):
    """Output of each prediction step, per n-gram and bit. ``share`` is the interpolation weight of ``knot + 1``."""

    inputs: np.ndarray
    gate: np.ndarray
    log_odds: np.ndarray
    knot: np.ndarray
    share: np.ndarray
    refined: np.ndarray


def _mix(
    counts: np.ndarray,
    partial_bytes: np.ndarray,
    weights: np.ndarray,
    corrections: np.ndarray,
) -> _MixerOutput:
    inputs = np.log((counts[..., 1] + PSEUDO_COUNT) / (counts[..., 0] + PSEUDO_COUNT))
    evidence = (
        np.log2(1 + 3 * (counts[:, :, -1, 0] + counts[:, :, -1, 1])).astype(int) // 2
    )
    gate = np.minimum(evidence, EVIDENCE_LEVELS - 1) * 8 + np.arange(8)
    log_odds = np.einsum("gbp,gbp->gb", inputs, weights.take(gate, axis=0))
    fraction, lower = np.modf(np.clip(log_odds, -MAP_RANGE, MAP_RANGE) + MAP_RANGE)
    knot = partial_bytes * NUM_KNOTS + lower.astype(int)
    refined = (
        log_odds + corrections[knot] * (1 - fraction) + corrections[knot + 1] * fraction
    )
    return _MixerOutput(inputs, gate, log_odds, knot, fraction, refined)


def _init_parameters(predictors: PredictorConfig) -> tuple[np.ndarray, np.ndarray]:
    num_inputs = len(predictors.orders)
    return np.full((NUM_GATES, num_inputs), 1 / num_inputs, np.float32), np.zeros(
        256 * NUM_KNOTS, np.float32
    )


def _train_mixer(
    rows: pa.Table, counter_sets: Sequence[Counters], predictors: PredictorConfig
) -> np.ndarray:
    """Run one online pass of damped Newton steps over n-grams in hash order. Return the weights followed by the map.

    Each bit is predicted from leave-one-out counts, since rare contexts would otherwise look like perfect predictors.
    """
    weights, corrections = _init_parameters(predictors)
    num_inputs = weights.shape[1]
    hessian = np.zeros((NUM_GATES, num_inputs, num_inputs))
    map_curvature = np.full(len(corrections), 20.0)
    all_ngrams = rows["gram"].to_numpy().view(np.uint64)
    all_frequencies = rows["count"].to_numpy()
    hash_order = np.argsort(arrays.mix64(all_ngrams))
    counts = _bit_counts(all_ngrams, counter_sets)
    for batch_indices in np.array_split(
        hash_order, -(-len(hash_order) // NGRAMS_PER_STEP)
    ):
        ngrams = all_ngrams[batch_indices]
        frequencies = all_frequencies[batch_indices, None]
        partial_bytes, bits = _bits(ngrams)
        leave_one_out_counts = (
            counts[batch_indices] - np.eye(2, dtype=np.float32)[bits][:, :, None]
        )
        mixed = _mix(leave_one_out_counts, partial_bytes, weights, corrections)

        error, curvature = _gradient_and_curvature(mixed.log_odds, bits, frequencies)
        inputs, gate = mixed.inputs.reshape(-1, num_inputs).T, mixed.gate.ravel()
        gradient = np.array(
            [np.bincount(gate, error * x_i, NUM_GATES) for x_i in inputs]
        ).T
        products = [
            [np.bincount(gate, curvature * x_i * x_j, NUM_GATES) for x_i in inputs]
            for x_j in inputs
        ]
        hessian = 0.98 * hessian + np.array(products).T
        damping = (10 + 0.002 * np.trace(hessian, axis1=1, axis2=2))[
            :, None, None
        ] * np.eye(num_inputs)
        update = np.linalg.solve(hessian + damping, gradient[..., None])[..., 0]
        weights += update / np.maximum(1, 4 * np.abs(update).max(axis=1, keepdims=True))

        error, curvature = _gradient_and_curvature(mixed.refined, bits, frequencies)
        knots = np.append(mixed.knot, mixed.knot + 1)
        knot_weights = np.append(1 - mixed.share, mixed.share)
        map_curvature += np.bincount(
            knots, np.tile(curvature, 2) * knot_weights, len(corrections)
        )
        update = (
            np.bincount(knots, np.tile(error, 2) * knot_weights, len(corrections))
            / map_curvature
        )
        corrections += np.clip(update, -0.25, 0.25)
    return np.append(weights, corrections)


def _gradient_and_curvature(
    log_odds: np.ndarray, bits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood's gradient and curvature with respect to the log-odds, weighted by ``counts``."""
    prob_one = 0.5 + 0.5 * np.tanh(log_odds.astype(float) / 2)
    return (counts * (bits - prob_one)).ravel(), (
        counts * prob_one * (1 - prob_one)
    ).ravel()


class ContextModel(NamedTuple):
    """A fitted model. Common contexts are in the broadcast ``counters``, and all others, if any, in ``rare``."""

    predictors: PredictorConfig
    counters: Broadcast
    rare: DataFrame | None
    weights: np.ndarray
    corrections: np.ndarray


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, STRETCH_BYTES):
            for ngrams, _ in _iter_ngram_chunks(batch["text"], order):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {"gram": unique_ngrams.view(np.int64), "count": counts}
                )

    return (
        texts.mapInArrow(count_partition, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _aggregate_contexts(ngrams: DataFrame, predictors: PredictorConfig) -> DataFrame:
    """Collect the ``followers`` (``count << 8 | byte``) and ``total`` per ``context`` (``length << 56 | bytes``)."""

    def get_followers(order: int) -> DataFrame:
        order_ngrams = ngrams
        if order < predictors.orders[-1]:
            suffix = F.col("gram").bitwiseAND((1 << 8 * (order + 1)) - 1).alias("gram")
            order_ngrams = ngrams.groupBy(suffix).agg(F.sum("count").alias("count"))
        context = F.shiftrightunsigned("gram", 8).bitwiseOR(order << 56)
        follower = F.shiftleft("count", 8).bitwiseOR(F.col("gram").bitwiseAND(255))
        return order_ngrams.select(
            context.alias("context"), follower.alias("follower"), "count"
        )

    by_context = reduce(DataFrame.union, map(get_followers, predictors.orders)).groupBy(
        "context"
    )
    return by_context.agg(
        F.collect_list("follower").alias("followers"), F.sum("count").alias("total")
    )


def _split_contexts_by_frequency(
    contexts: DataFrame, common_grams: int
) -> tuple[pa.Table, DataFrame | None]:
    """Return the most frequent contexts (at most ``common_grams`` followers in total) and the rest, if any."""
    bit_length = F.length(F.bin("total"))
    histogram = sorted(
        contexts.groupBy(bit_length).agg(F.sum(F.size("followers"))).collect(),
        reverse=True,
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    cutoff_bits = next(
        (
            bits
            for (bits, _), count in zip(histogram, cumulative_counts)
            if count > common_grams
        ),
        0,
    )
    common = contexts.filter(bit_length > cutoff_bits).drop("total").toArrow()
    return common, (
        contexts.filter(bit_length <= cutoff_bits).drop("total")
        if cutoff_bits
        else None
    )


def _apply_per_bundle(
    df: DataFrame,
    lookup_keys: DataFrame,
    model: ContextModel,
    action: Callable[[pa.Table, Sequence[Counters]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``action`` per ``bundle``, with the common counters and those for its ``(bundle, context)`` lookup keys."""
    predictors = model.predictors
    common = model.counters
    bundles = df.groupBy("bundle")
    if model.rare is None:
        return bundles.applyInArrow(lambda rows: action(rows, [common.value]), schema)
    rare_by_bundle = (
        lookup_keys.toDF("asker", "context")
        .join(model.rare, "context")
        .groupBy("asker")
    )
    return bundles.cogroup(rare_by_bundle).applyInArrow(
        lambda rows, rare: action(
            rows, [common.value, _build_counters(rare, predictors)]
        ),
        schema,
    )


def fit_context_model(
    documents: DataFrame,
    predictors: PredictorConfig = PredictorConfig(),
    text_column: str = "text",
    common_grams: int = MAX_COMMON_NGRAMS,
) -> ContextModel:
    """Fit a model on the full text of every row. ``common_grams`` caps the broadcast size without affecting scores."""
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    ngrams = materialize(_count_ngrams(texts, predictors.orders[-1]))
    common, rare = _split_contexts_by_frequency(
        materialize(_aggregate_contexts(ngrams, predictors)), common_grams
    )
    counters = documents.sparkSession.sparkContext.broadcast(
        _build_counters(common, predictors)
    )
    model = ContextModel(predictors, counters, rare, *_init_parameters(predictors))
    num_shards = ngrams.count() // NGRAMS_PER_LEARNER + 1
    shards = ngrams.withColumn(
        "bundle", F.pmod(F.xxhash64("gram"), num_shards)
    ).repartition(num_shards, "bundle")

    def get_lookup_keys(rows: pa.Table) -> pa.Table:
        rare_contexts = _find_rare_contexts(
            rows["gram"].to_numpy().view(np.uint64), counters.value
        )
        return pa.table(
            {
                "bundle": pa.repeat(rows["bundle"][0], len(rare_contexts)),
                "context": rare_contexts,
            }
        )

    def train_shard(rows: pa.Table, counter_sets: Sequence[Counters]) -> pa.Table:
        params = _train_mixer(rows, counter_sets, predictors)
        arrays.release_memory()
        return pa.table({"place": np.arange(len(params)), "value": params})

    lookup_keys = shards.groupBy("bundle").applyInArrow(
        get_lookup_keys, "bundle long, context long"
    )
    shard_params = _apply_per_bundle(
        shards, lookup_keys, model, train_shard, "place long, value float"
    )
    averages = (
        shard_params.groupBy("place")
        .agg(F.avg("value").cast("float").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    if len(averages):
        model.weights.ravel()[:], model.corrections[:] = np.split(
            averages["value"].to_numpy(), [model.weights.size]
        )
    return model


def _predict_log_odds(
    ngrams: np.ndarray, model: ContextModel, counter_sets: Sequence[Counters]
) -> np.ndarray:
    """Return refined and per-predictor log-odds against each n-gram's true bits, plus a final zero row for padding."""
    log_odds = np.zeros(
        (len(ngrams) + 1, 8, 1 + len(model.predictors.orders)), np.float32
    )
    sort_indices = np.argsort(_context_keys(ngrams, model.predictors.orders[-1]))
    for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
        batch_indices = sort_indices[start : start + NGRAM_BATCH_SIZE]
        partial_bytes, bits = _bits(ngrams[batch_indices])
        mixed = _mix(
            _bit_counts(ngrams[batch_indices], counter_sets),
            partial_bytes,
            model.weights,
            model.corrections,
        )
        signs = (1 - 2 * bits).astype(np.float32)[:, :, None]
        log_odds[batch_indices] = np.dstack([mixed.refined, mixed.inputs]) * signs
    return log_odds


def code_lengths(texts: pa.Array, model: ContextModel) -> np.ndarray:
    """Return each text's code length in nats. Expects texts that fit in one chunk together, or a single longer text."""
    if model.rare is not None:
        raise ValueError(
            "Part of this model is a table, so texts must be scored by context_scores"
        )
    return _code_lengths(texts, model, [model.counters.value])


def _code_lengths(
    texts: pa.Array, model: ContextModel, counter_sets: Sequence[Counters]
) -> np.ndarray:
    nats = np.zeros(len(texts))
    weights = np.zeros((len(texts), 1 + len(model.predictors.orders)), np.float32)
    weights[:, 0] = 1
    for ngrams, offsets in _iter_ngram_chunks(texts, model.predictors.orders[-1]):
        # Deduplicate the n-grams: before the final mixer, a prediction depends only on the n-gram.
        encoded = pa.array(ngrams).dictionary_encode()
        arrays.release_memory()
        log_odds = _predict_log_odds(encoded.dictionary.to_numpy(), model, counter_sets)
        codes = encoded.indices.to_numpy()
        lengths = np.diff(offsets)
        for batch_indices in np.array_split(
            np.argsort(lengths), -(-len(texts) // TEXT_BATCH_SIZE)
        ):
            for start in range(0, lengths[batch_indices[-1]], BLOCK_BYTES):
                active = batch_indices[lengths[batch_indices] > start]
                positions = np.arange(start, start + BLOCK_BYTES)
                is_padding = positions >= lengths[active, None]
                block = np.where(
                    is_padding,
                    -1,
                    codes.take(offsets[active, None] + positions, mode="clip"),
                )
                inputs = log_odds.take(block, axis=0).reshape(
                    len(active), 8 * BLOCK_BYTES, -1
                )
                inputs = np.ascontiguousarray(inputs.transpose(0, 2, 1))
                odds_against = np.exp(
                    np.clip((weights[active, None, :] @ inputs)[:, 0], -30, 30)
                )
                inverse_probs = 1 + odds_against
                # A product of 16 factors of up to e^30 fits in a double, so one logarithm covers all 16.
                products = inverse_probs.reshape(len(active), 16, -1).prod(
                    axis=1, dtype=float
                )
                nats[active] += np.log(products).sum(axis=1) - 8 * is_padding.sum(
                    axis=1
                ) * np.log(2)
                gradient = (inputs @ (odds_against / inverse_probs)[:, :, None])[..., 0]
                weights[active] -= np.clip(
                    LEARNING_RATE * gradient, -MAX_STEP, MAX_STEP
                )
    return nats


def bundle_texts(
    documents: DataFrame,
    model: ContextModel,
    *keep_columns: str,
    text_column: str = "text",
) -> DataFrame:
    """Materialize ``keep_columns`` and ``text``, assigning each row a unique ``row`` id and a size-limited ``bundle``.

    In each bundle's first row, ``other_contexts`` lists all the bundle's contexts that are missing from the broadcast.
    """
    common = model.counters
    order = model.predictors.orders[-1]
    has_rare = model.rare is not None

    def assign_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(
            arrays.split_batches(batches, STRETCH_BYTES)
        ):
            chunks = _iter_ngram_chunks(batch["text"], order) if has_rare else ()
            rare = pa.chunked_array(
                [_find_rare_contexts(ngrams, common.value) for ngrams, _ in chunks],
                pa.int64(),
            )
            rare = rare.unique()
            context_lists = pa.ListArray.from_arrays(
                np.append(0, np.full(len(batch), len(rare))), rare
            )
            bundle_ids = pa.repeat(
                TaskContext.get().partitionId() << 32 | batch_index, len(batch)
            )
            yield batch.append_column("bundle", bundle_ids).append_column(
                "other_contexts", context_lists
            )

    texts = documents.select(
        *keep_columns, F.col(text_column).cast("string").alias("text")
    )
    bundled = texts.mapInArrow(
        assign_bundles,
        f"{texts.schema.toDDL()}, bundle long, other_contexts array<long>",
    )
    return materialize(bundled.withColumn("row", F.monotonically_increasing_id()))


def context_scores(bundled: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``log10_probability`` and ``bits_per_byte`` per ``row`` of :func:`bundle_texts`, end marker included."""
    executor_model = model._replace(rare=None)

    def score_bundle(rows: pa.Table, counter_sets: Sequence[Counters]) -> pa.Table:
        texts = rows["text"].combine_chunks()
        nats = _code_lengths(texts, executor_model, counter_sets)
        sizes = arrays.byte_lengths(texts) + 1
        arrays.release_memory()
        return pa.table(
            {
                "row": rows["row"],
                "log10_probability": -nats / np.log(10),
                "bits_per_byte": nats / np.log(2) / sizes,
            }
        )

    lookup_keys = bundled.select("bundle", F.explode("other_contexts"))
    schema = "row long, log10_probability double, bits_per_byte double"
    return _apply_per_bundle(
        bundled.select("bundle", "row", "text"),
        lookup_keys,
        model,
        score_bundle,
        schema,
    )
