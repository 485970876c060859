"""Pack examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens. Sequences are filled one at a time using the
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the chunks that fit, pick
the one whose demand vector has the largest dot product with the remaining capacity.

Each task packs its own partition in pools of bounded size, so there is no shuffle and no key skew. The output is
deterministic for the same input files, including across task retries.

A null prompt or text is treated as empty, so an example may consist of just the end id. Examples too large for one
sequence are split into chunks. Every row is packed, even if its id is null or duplicated. Ties go to the earlier
chunk. Empty input produces no sequences. Only the id, prompt and text columns are read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm import batches as arrays
from cinefold.llm.rows import get_column_type
from cinefold.llm.tokenization import Encoder, SharedTokenizer

# Pools are capped by text size, or by count for short examples. Only a pool's last sequence can be left half empty.
MAX_POOL_BYTES = 3 << 20
MAX_POOL_EXAMPLES = 4096


@dataclass(frozen=True)
class Limits:
    """Capacity limits for one packed sequence.

    If no whole chunk fits and more than ``padding`` tokens are free, a chunk is split to fill them. With ``None``, an
    example that fits in one sequence is never split, which suits instruction-tuning data.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    padding: int | None = None

    def __post_init__(self):
        if (
            min(self.tokens, self.segments, self.loss_tokens) < 1
            or (self.padding or 0) < 0
        ):
            raise ValueError("Limits must be positive")


def _max_fitting_length(
    prompt_length: int, length: int, free_tokens: int, free_loss: int
) -> int:
    """Return how many of a chunk's tokens fit, given that its first ``prompt_length`` tokens are excluded from the loss."""
    return min(length, free_tokens, max(prompt_length, 0) + free_loss)


def plan_sequences(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: Limits
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield the sequences for one pool, each as a list of ``(example index, start, length)`` chunks."""
    prompt_ends, chunks = prompt_lengths.tolist(), []
    for example_idx, total in enumerate(lengths.tolist()):
        start = 0
        while start < total:
            length = _max_fitting_length(
                prompt_ends[example_idx] - start,
                total - start,
                limits.tokens,
                limits.loss_tokens,
            )
            if length == limits.tokens:
                yield [(example_idx, start, length)]
            else:
                chunks.append((example_idx, start, length))
            start += length

    def count_loss_tokens(example_idx: int, start: int, length: int) -> int:
        return max(0, start + length - max(start, prompt_ends[example_idx]))

    # Fully packed chunks get a negative demand so that they are never selected again.
    token_demand = np.array([length for _, _, length in chunks], float)
    loss_demand = np.array([count_loss_tokens(*chunk) for chunk in chunks], float)
    num_pending = len(chunks)
    while num_pending:
        sequence = []
        free_tokens = limits.tokens
        free_loss = limits.loss_tokens
        while num_pending and free_tokens and len(sequence) < limits.segments:
            # Every chunk uses one segment, so that term of the dot product is constant and can be omitted.
            scores = token_demand * (free_tokens / limits.tokens**2) + loss_demand * (
                free_loss / limits.loss_tokens**2
            )
            feasible_scores = scores * (
                (token_demand <= free_tokens) & (loss_demand <= free_loss)
            )
            if feasible_scores[best := feasible_scores.argmax()] <= 0:
                if limits.padding is None or free_tokens <= limits.padding:
                    break
                best = scores.argmax()
            example_idx, start, length = chunks[best]
            if not (
                taken := _max_fitting_length(
                    prompt_ends[example_idx] - start, length, free_tokens, free_loss
                )
            ):
                break
            sequence.append((example_idx, start, taken))
            free_tokens = free_tokens - taken
            free_loss = free_loss - count_loss_tokens(*sequence[-1])
            chunks[best] = example_idx, start + taken, length - taken
            token_demand[best], loss_demand[best] = (
                (length - taken, count_loss_tokens(*chunks[best]))
                if taken < length
                else (-1, -1)
            )
            num_pending -= taken == length
        yield sequence


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: Encoder,
    end_id: int,
    limits: Limits,
    first_sequence_id: int,
) -> pa.RecordBatch:
    prompt_ids, prompt_offsets = encoder.encode(pool["prompt"])
    text_ids, text_offsets = encoder.encode(pool["text"], end_id)
    prompt_lengths = np.diff(prompt_offsets)
    offsets = prompt_offsets + text_offsets
    token_ids = np.insert(
        text_ids, np.repeat(text_offsets[:-1], prompt_lengths), prompt_ids
    )
    sequences = list(plan_sequences(np.diff(offsets), prompt_lengths, limits))

    input_ids = np.full((len(sequences), limits.tokens), end_id, "<u4")
    loss_mask = np.zeros(input_ids.shape, np.uint8)
    placements = []
    for row, sequence in enumerate(sequences):
        offset = 0
        for example_idx, start, length in sequence:
            input_ids[row, offset : offset + length] = token_ids[
                offsets[example_idx] + start :
            ][:length]
            loss_mask[
                row,
                offset + max(0, prompt_lengths[example_idx] - start) : offset + length,
            ] = 1
            placements.append((example_idx, start, length, offset))
            offset += length

    example_idx, start, length, offset = np.array(placements).T
    segments = pa.StructArray.from_arrays(
        [
            pool["id"].take(example_idx),
            start,
            length,
            np.diff(offsets)[example_idx],
            offset,
        ],
        ["id", "start", "length", "example_tokens", "offset"],
    )
    segment_offsets = arrays.lengths_to_offsets(np.fromiter(map(len, sequences), int))
    row_indices = np.arange(len(sequences) + 1)
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + row_indices[:-1],
            "input_ids": arrays.to_binary_array(
                input_ids.ravel(), row_indices * limits.tokens
            ),
            "loss_mask": arrays.to_binary_array(
                loss_mask.ravel(), row_indices * limits.tokens
            ),
            "n_tokens": np.add.reduceat(length, segment_offsets[:-1]),
            "n_loss_tokens": loss_mask.sum(axis=1, dtype=np.int64),
            "segments": pa.ListArray.from_arrays(segment_offsets, segments),
        }
    )


def pack_examples(
    examples: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenize and pack each example as its prompt, text and ``end_id``. Prompt tokens are excluded from the loss.

    Returns one row per sequence: a unique ``sequence_id``; ``input_ids`` as little-endian unsigned 32-bit integers,
    padded with ``end_id``; a ``loss_mask`` of one byte per token; ``n_tokens``; ``n_loss_tokens``; and ``segments``.
    Each segment covers ``length`` tokens of example ``id``, beginning at ``start`` in the example and at ``offset`` in
    the sequence. ``example_tokens`` is the example's total token count.
    """
    prompt = F.col(prompt_column) if prompt_column else F.lit(None)
    inputs = examples.select(
        F.col(id_column).alias("id"),
        prompt.cast("string").alias("prompt"),
        F.col(text_column).cast("string").alias("text"),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = arrays.byte_lengths(batch["prompt"]) + arrays.byte_lengths(
                batch["text"]
            )
            for pool_slice in arrays.slice_by_size(
                np.maximum(sizes, MAX_POOL_BYTES // MAX_POOL_EXAMPLES), MAX_POOL_BYTES
            ):
                sequences = _pack_pool(
                    batch[pool_slice], tokenizer.encoder(), end_id, limits, next_id
                )
                next_id += len(sequences)
                yield sequences

    segment_fields = f"id: {get_column_type(inputs, 'id')}, start: long, length: long, example_tokens: long, offset: long"
    schema = "sequence_id long, input_ids binary, loss_mask binary, n_tokens long, n_loss_tokens long"
    return inputs.sortWithinPartitions(*inputs.columns).mapInArrow(
        pack_partition, f"{schema}, segments array<struct<{segment_fields}>>"
    )
