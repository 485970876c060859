"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of a shingle's hash select a bucket. Each bucket stores its minimum hash as a 16-bit register that encodes
the number of leading zeros in the remaining bits and the ten bits after the first set bit. Empty buckets are zero.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cinefold.llm import batches as arrays

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits used to compute a register. A double represents this many bits exactly.
VALUE_BITS = 52
# Odd multiplier derived from the golden ratio, used to combine a sequence of hashes into one.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes for each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit digest of each shingle set."""
        return pa.array(
            [
                xxhash.xxh3_128_digest(hashes)
                for hashes in np.split(self.hashes, self.offsets[1:-1])
            ],
            pa.binary(),
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. Shorter texts have one shingle, or none if they have no words."""
    vocabulary, codes, offsets = arrays.split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.insert(word_hashes[codes], np.repeat(offsets[1:], width - 1), 0)
    combined = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        combined = combined * HASH_MULTIPLIER + padded[i : i + len(combined)]
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = arrays.mix64(
        combined[
            arrays.concat_ranges(
                offsets[:-1] + (width - 1) * np.arange(len(counts)), counts
            )
        ]
    )
    offsets = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_indices = np.flatnonzero(
        arrays.run_start_mask(hashes, arrays.parent_indices(offsets))
    )
    return ShingleSets(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def compute_registers(sets: ShingleSets) -> np.ndarray:
    """Compute one row of HyperMinHash registers per shingle set."""
    slots = arrays.parent_indices(sets.offsets) << BUCKET_BITS | (
        sets.hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = arrays.run_start_mask(slots)
    values = (
        sets.hashes[is_bucket_min]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - VALUE_BITS)
    )
    fraction, bit_length = np.frexp((values | np.uint64(1)).astype(float))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(int)
    registers = np.zeros((len(sets.offsets) - 1, NUM_BUCKETS), "<u2")
    registers.ravel()[slots[is_bucket_min]] = (
        VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def registers_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one LSH key per sketch and band of ``band_width`` registers. Every sketch must have a non-empty bucket.

    Empty buckets would make all short texts collide, so each is filled from the first non-empty bucket in its own fixed
    random probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    dense = registers.astype(np.uint64)
    sketch_idx, bucket_idx = np.nonzero(registers == 0)
    seeds = np.arange(NUM_BUCKETS, dtype=np.uint64)
    while len(sketch_idx):
        seeds += np.uint64(NUM_BUCKETS)
        probe_idx = (arrays.mix64(seeds) % np.uint64(NUM_BUCKETS)).astype(np.int64)[
            bucket_idx
        ]
        probe_values = registers[sketch_idx, probe_idx]
        found = probe_values > 0
        dense[sketch_idx[found], bucket_idx[found]] = (
            probe_idx[found] + 1
        ) << 16 | probe_values[found]
        sketch_idx = sketch_idx[~found]
        bucket_idx = bucket_idx[~found]
    num_bands = NUM_BUCKETS // band_width
    keys = np.arange(num_bands, dtype=np.uint64)
    for i in range(band_width):
        keys = arrays.mix64(
            keys * HASH_MULTIPLIER + dense[:, i * num_bands : (i + 1) * num_bands]
        )
    return keys.view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match by chance for two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. The sum runs over the leading-zero counts. For a
    given count, all mantissas represent intervals of equal width.
    """
    rate = sizes[:, None] / NUM_BUCKETS
    other_rate = other_sizes[:, None] / NUM_BUCKETS
    total_rate = rate + other_rate
    lower_bound = 0.5 ** np.arange(1, 33)
    density = (
        rate
        * other_rate
        / total_rate
        * (np.exp(-total_rate * lower_bound) - np.exp(-total_rate * 2 * lower_bound))
    )
    return NUM_BUCKETS * (density * lower_bound).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of buckets used for each pair of non-empty sets."""
    num_filled = np.count_nonzero(registers | other_registers, axis=1)
    num_matching = np.count_nonzero(
        (registers == other_registers) & (registers > 0), axis=1
    )
    return (
        num_matching - expected_collisions(sizes, other_sizes)
    ) / num_filled, num_filled
