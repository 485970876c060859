"""Bloom filters that reduce a join's shuffle when there are too many keys to broadcast.

Each filter is a DataFrame of at most ``SCREEN_WORDS`` 64-bit words, so it is safe to broadcast regardless of the
number of keys. It has no false negatives, and an exact join removes the few false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.sources import files
from cinefold.sources.tables import FILE_COUNT_THRESHOLD

SCREEN_WORDS = 1 << 20
BITS_PER_KEY = 3
# Below this size, shuffling the data is faster than building a Bloom filter.
MIN_SCREENED_BYTES = 1 << 20


def should_use_bloom_filter(size: int) -> bool:
    """Return whether an input of ``size`` bytes is large enough to benefit from a Bloom filter."""
    return size >= MIN_SCREENED_BYTES


def _is_small(df: DataFrame) -> bool:
    sizes = files.get_input_file_sizes(df, at_most=FILE_COUNT_THRESHOLD)
    return bool(sizes) and not should_use_bloom_filter(sum(sizes))


def _bloom_word_and_mask(key: list[Column]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    # Shifting a long uses only the lowest six bits of the shift amount.
    shifts = (
        F.shiftrightunsigned(key_hash, 58 - 6 * i).cast("int")
        for i in range(BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.pmod(key_hash, F.lit(SCREEN_WORDS)), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )


def _join_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    word, mask = _bloom_word_and_mask(
        [F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    bloom_df = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bloom_df),
        (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows that match ``keys_df`` on all its columns, without shuffling ``df``."""
    return df if _is_small(df) else _join_bloom_filter(df, keys_df, "left_semi")


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, left_keys_df: DataFrame | None = None
) -> DataFrame:
    """Perform an exact anti-join on all columns of ``keys_df``, shuffling only rows that pass its Bloom filter.

    If given, ``left_keys_df`` must contain every key in ``df``. Most dropped rows then skip the shuffle too:
    a key-only join identifies the false positives, and a second Bloom filter selects their rows.
    """
    key = keys_df.columns
    if _is_small(df):
        return df.join(keys_df, key, "left_anti").select(*df.columns)
    candidates_df = _join_bloom_filter(df, keys_df, "left_semi")
    if left_keys_df is not None:
        false_positives_df = _join_bloom_filter(
            left_keys_df, keys_df, "left_semi"
        ).join(keys_df, key, "left_anti")
        candidates_df = _join_bloom_filter(
            candidates_df, false_positives_df, "left_semi"
        )
    return _join_bloom_filter(df, keys_df, "left_anti").unionByName(
        candidates_df.join(keys_df, key, "left_anti")
    )
