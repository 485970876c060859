"""A word unigram model with exact counts, used as a baseline for stronger language models.

Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token per text. The vocabulary grows with
the corpus, so it stays in a DataFrame. A bounded set of the most frequent words is broadcast, which removes the hot
keys and most tokens from the join that looks up the remaining words.

Null and empty texts consist of just the end token, long texts are not truncated, and each row is scored separately.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm import batches as arrays
from cinefold.sources.scratch import materialize

PSEUDO_COUNT = 0.5
# Broadcast size limits: number of words and bytes per word.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 40


class UnigramModel(NamedTuple):
    """Counts of ``common`` and ``rare`` words, plus the end token count, total token count and vocabulary size."""

    common: Broadcast
    rare: DataFrame
    ends: int
    tokens: int
    distinct: int


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each batch slice. The end token is represented by the empty string."""
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(batch["text"])
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch({"word": [b""], "count": [len(batch)]})


def fit_unigrams(
    documents: DataFrame,
    text_column: str = "text",
    common_words: int = MAX_COMMON_WORDS,
) -> UnigramModel:
    """Fit the model by counting all tokens. ``common_words`` limits the broadcast size and does not affect scores."""
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    counts = texts.mapInArrow(_count_words, "word binary, count long").groupBy("word")
    counts = materialize(counts.agg(F.sum("count").alias("count")))
    bit_length = F.length(F.bin("count"))
    n_ends = F.sum(F.when(F.length("word") == 0, F.col("count")).otherwise(0))
    buckets = (
        counts.groupBy(bit_length)
        .agg(F.count("*"), F.sum("count"), n_ends)
        .toDF("bits", "words", "tokens", "ends")
    )
    buckets = sorted(buckets.collect(), reverse=True)
    cumulative_words = accumulate(bucket.words for bucket in buckets)
    rare_bits = next(
        (
            bucket.bits
            for bucket, n_words in zip(buckets, cumulative_words)
            if n_words > common_words
        ),
        0,
    )
    is_common = (bit_length > rare_bits) & (F.length("word") <= MAX_COMMON_WORD_BYTES)
    common_counts = documents.sparkSession.sparkContext.broadcast(
        counts.filter(is_common).toArrow().combine_chunks()
    )
    totals = (
        sum(bucket[name] for bucket in buckets) for name in ("ends", "tokens", "words")
    )
    return UnigramModel(common_counts, counts.filter(~is_common), *totals)


def _score_common_words(text: Column, common_counts: Broadcast) -> Column:
    """Return a struct of ``n_words``, the summed smoothed log counts of common words, and the ``other_words``."""

    def score_slice(texts: pa.Array) -> pa.Array:
        vocabulary, codes, offsets = arrays.split_words(texts)
        counts = np.zeros(len(vocabulary) + 1)
        vocab_indices = (
            pc.index_in(common_counts.value["word"], vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        counts[vocab_indices] = common_counts.value["count"].to_numpy()
        log_counts = np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)
        other_indices = np.flatnonzero((counts == 0)[codes])
        columns = [
            np.diff(offsets),
            np.bincount(
                arrays.parent_indices(offsets), log_counts[codes], len(texts)
            ).astype(float),
            pa.ListArray.from_arrays(
                np.searchsorted(other_indices, offsets),
                vocabulary.take(codes[other_indices]),
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "log_counts", "other_words"]
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_slice(texts[text_slice])
                for text_slice in arrays.iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(
        score_batch,
        "struct<n_words: long, log_counts: double, other_words: array<binary>>",
    )(text)


def unigram_scores(
    documents: DataFrame,
    model: UnigramModel,
    *passthrough_columns: Column | str,
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``passthrough_columns``, ``n_tokens``, ``n_known`` and log10 probability as ``base_score``."""
    common_scores = _score_common_words(F.col(text_column).cast("string"), model.common)
    scores_df = documents.select(
        F.struct(*passthrough_columns).alias("carried"), common_scores.alias("tally")
    )
    scores_df = materialize(
        scores_df.select(
            "carried", "tally.*", F.monotonically_increasing_id().alias("row")
        )
    )
    rare_scores_df = (
        scores_df.select("row", F.explode("other_words").alias("word"))
        .join(model.rare, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + PSEUDO_COUNT)).alias("rare_log_counts"),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_unknown = F.col("n_other") - F.zeroifnull("n_rare")
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + n_unknown * np.log10(PSEUDO_COUNT)
    )
    log_total = np.log10(model.tokens + PSEUDO_COUNT * (model.distinct + 1))
    return (
        scores_df.withColumn("n_other", F.size("other_words"))
        .join(rare_scores_df, "row", "left")
        .select(
            "carried.*",
            n_tokens.alias("n_tokens"),
            (F.col("n_words") - n_unknown + int(model.ends > 0)).alias("n_known"),
            (
                log_counts + np.log10(model.ends + PSEUDO_COUNT) - n_tokens * log_total
            ).alias("base_score"),
        )
    )
