"""Test unigram scores against reference counts, and context mixing against a bitwise reference and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinefold.llm import queries
from cinefold.llm import context_mixing as mixing
from cinefold.llm.unigram import fit_unigrams, unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    PROSE,
    documents,
    lowercase_ascii,
    read_table_rows,
    words,
)


def tokens(text):
    return [*words(lowercase_ascii(text)), None]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def unigram_score(text, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs = [counts[token] for token in tokens(text)]
    return (
        len(freqs),
        sum(map(bool, freqs)),
        round(sum(math.log10((count + 0.5) / total) for count in freqs), 3),
    )


def test_report_matches_reference_counts(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    counts = Counter(
        token
        for doc_id, text in docs
        if not is_held_out(doc_id)
        for token in tokens(text)
    )
    rows = queries.language_model_report(spark, corpus_dir).collect()
    assert Counter(
        (*row[:4], round(row.base_score, 3), row.train_tokens) for row in rows
    ) == Counter(
        (doc_id, is_held_out(doc_id), *unigram_score(text, counts), counts.total())
        for doc_id, text in docs
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in rows)


@pytest.mark.parametrize("common_words", [0, 20])
def test_unigram_scores_are_independent_of_broadcast_size(spark, common_words):
    model = fit_unigrams(
        documents(spark, EDGE_CASE_DOCUMENTS[5:]), common_words=common_words
    )
    assert len(model.common.value) <= common_words
    counts = Counter(
        token for _, text in EDGE_CASE_DOCUMENTS[5:] for token in tokens(text)
    )
    docs = [*EDGE_CASE_DOCUMENTS, (99, "never seen")]
    rows = unigram_scores(documents(spark, docs), model, "doc_id").collect()
    expected = Counter((doc_id, *unigram_score(text, counts)) for doc_id, text in docs)
    assert Counter((*row[:3], round(row.base_score, 3)) for row in rows) == expected


@pytest.fixture(scope="module")
def texts(small_dir):
    return [text for (text,) in read_table_rows(small_dir, "documents", "text")]


@pytest.fixture(scope="module")
def model(spark, texts):
    return mixing.fit_context_model(documents(spark, enumerate(texts[40:])))


def bits_per_byte(texts, model):
    return (
        mixing.code_lengths(pa.array(texts), model).sum()
        / math.log(2)
        / sum(len(text.encode()) for text in texts)
    )


def extract_ngrams(text, order):
    data = bytes(order) + lowercase_ascii(text).encode() + bytes([mixing.END_MARKER])
    return [data[start : start + order + 1] for start in range(len(data) - order)]


def reference_bit_counts(texts, orders):
    """Count (context, bit prefix of the next byte) pairs. Prefixes are encoded with a leading 1 as a sentinel bit."""
    counts = Counter()
    for ngram, count in Counter(
        ngram
        for text in texts
        for order in orders
        for ngram in extract_ngrams(text, order)
    ).items():
        for shift in range(8):
            counts[ngram[:-1], (256 | ngram[-1]) >> shift] += count
    return counts


def reference_bitwise_loss(text, model, counts):
    nats, orders = 0, model.predictors.orders
    output_weights = np.eye(1 + len(orders))[0]
    gradient = 0 * output_weights
    for pos, ngram in enumerate(extract_ngrams(text, orders[-1]), 1):
        byte, contexts = ngram[-1], [ngram[-1 - order : -1] for order in orders]
        for bit_index in range(8):
            prefix = (256 | byte) >> (8 - bit_index)
            zeros, ones = np.array(
                [
                    [counts[context, 2 * prefix + bit] for context in contexts]
                    for bit in (0, 1)
                ]
            )
            logits = np.log(
                (ones + mixing.PSEUDO_COUNT) / (zeros + mixing.PSEUDO_COUNT)
            )
            evidence_level = min(
                int(math.log2(1 + 3 * (zeros[-1] + ones[-1]))) // 2,
                mixing.EVIDENCE_LEVELS - 1,
            )
            mixed = logits @ model.weights[8 * evidence_level + bit_index]
            corrections = model.corrections.reshape(256, -1)[
                (256 | byte) >> (8 - bit_index)
            ][:-1]
            refined = mixed + np.interp(
                mixed + mixing.MAP_RANGE, range(len(corrections)), corrections
            )
            logits = np.append(refined, logits)
            prob_one, bit = (
                1 / (1 + math.exp(-logits @ output_weights)),
                byte >> (7 - bit_index) & 1,
            )
            nats -= math.log(prob_one if bit else 1 - prob_one)
            gradient += (bit - prob_one) * logits
        if pos % mixing.BLOCK_BYTES == 0:
            output_weights += np.clip(
                mixing.LEARNING_RATE * gradient, -mixing.MAX_STEP, mixing.MAX_STEP
            )
            gradient *= 0
    return nats


def test_code_lengths_match_bitwise_reference(model, texts, monkeypatch):
    samples = [None, "", "é", texts[0][:900], PROSE * 3]
    counts = reference_bit_counts(texts[40:], model.predictors.orders)
    expected = [reference_bitwise_loss(text, model, counts) for text in samples]
    assert mixing.code_lengths(pa.array(samples), model) == pytest.approx(
        expected, rel=1e-3
    )
    monkeypatch.setattr(mixing, "STRETCH_BYTES", 2 * mixing.BLOCK_BYTES)
    assert mixing.code_lengths(pa.array(samples[-1:]), model) == pytest.approx(
        expected[-1:], rel=1e-3
    )


@pytest.mark.parametrize(
    ("orders", "common_grams"), [((1, 2, 3, 4), 2000), ((0, 7), 0)]
)
def test_non_broadcast_contexts_keep_exact_counts(spark, texts, orders, common_grams):
    train_texts = [*texts[40:60], "é ü ß", None]
    train_df = documents(spark, enumerate(train_texts))
    predictors = mixing.PredictorConfig(orders)
    model = mixing.fit_context_model(train_df, predictors, common_grams=common_grams)
    assert (
        sum(len(ngram_counts.keys) for ngram_counts in model.counters.value.values())
        <= common_grams
    )
    assert model.weights == pytest.approx(
        mixing.fit_context_model(train_df, predictors).weights
    )

    samples = [None, "", "é ü ß", texts[0][:600], texts[40][:600]]
    counts = reference_bit_counts(train_texts, orders)
    bundled_df = mixing.bundle_texts(
        documents(spark, enumerate(samples)), model, "doc_id"
    )
    scores = (
        bundled_df.join(mixing.context_scores(bundled_df, model), "row")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        -reference_bitwise_loss(text, model, counts) / math.log(10) for text in samples
    ]
    assert [row.log10_probability for row in scores] == pytest.approx(
        expected, rel=1e-3
    )
    with pytest.raises(ValueError, match="is a table"):
        mixing.code_lengths(pa.array(samples), model)


def test_model_components_reduce_held_out_loss(model, texts, monkeypatch):
    held_out = texts[:40]
    shuffled = ["".join(random.Random(1).sample(text, len(text))) for text in held_out]
    baseline = model._replace(
        weights=np.full_like(model.weights, 0.25), corrections=0 * model.corrections
    )
    assert (
        bits_per_byte(held_out, model)
        < bits_per_byte(held_out, baseline)
        < 3.5
        < bits_per_byte(shuffled, model)
    )
    adaptive_losses = bits_per_byte(held_out, model), bits_per_byte(shuffled, model)
    monkeypatch.setattr(mixing, "LEARNING_RATE", 0)
    assert adaptive_losses[0] < bits_per_byte(held_out, model) and adaptive_losses[
        1
    ] < bits_per_byte(shuffled, model)


def test_model_is_independent_of_partitioning(spark, model, texts):
    repartitioned_model = mixing.fit_context_model(
        documents(spark, enumerate(texts[:39:-1])).repartition(5)
    )
    np.testing.assert_equal(repartitioned_model.counters.value, model.counters.value)
    assert repartitioned_model.weights == pytest.approx(model.weights)
