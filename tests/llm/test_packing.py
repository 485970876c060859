"""Test that sequence packing includes every token exactly once and respects all limits."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm import queries
from cinefold.llm.packing import Limits, plan_sequences, pack_examples
from cinefold.llm.tokenization import SharedTokenizer
from tests.llm.corpus import checksum, encode_text, read_table_rows, load_tokenizer


def test_report_packs_every_token_exactly_once(spark, corpus_dir):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    encoded = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = [*encode_text(tokenizer, text), 0]
        encoded.append(((doc_id, len(ids)), ids))
    ids_by_doc = dict(encoded)
    position_counts = Counter()
    sequence_lengths = Counter()
    for row in queries.packing_report(spark, corpus_dir).orderBy("offset").collect():
        doc_key = row.doc_id, row.doc_tokens
        assert row.ids_crc32 == checksum(
            ids_by_doc[doc_key][row.start : row.start + row.length]
        )
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and 0 < row.length <= 1024 - row.offset
        )
        sequence_lengths[row.sequence_id] += row.length
        position_counts.update(
            (doc_key, pos) for pos in range(row.start, row.start + row.length)
        )
    assert position_counts == Counter(
        (doc_key, pos) for doc_key, ids in encoded for pos in range(len(ids))
    )
    assert (
        sequence_lengths.total() >= 0.98 * 1024 * len(sequence_lengths)
        or sequence_lengths.total() < 1024
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=25
    ),
    st.builds(
        Limits,
        st.integers(1, 40),
        st.integers(1, 6),
        st.integers(1, 50),
        st.none() | st.integers(0, 5),
    ),
)
def test_respects_token_segment_and_loss_limits(examples, limits):
    prompt_lengths, answer_lengths = np.array(examples).T
    segments = defaultdict(list)
    for sequence in plan_sequences(
        prompt_lengths + answer_lengths, prompt_lengths, limits
    ):
        positions = [
            (example, pos)
            for example, start, length in sequence
            for pos in range(start, start + length)
        ]
        assert 0 < len(sequence) <= limits.segments and len(positions) <= limits.tokens
        assert (
            sum(pos >= prompt_lengths[example] for example, pos in positions)
            <= limits.loss_tokens
        )
        for example, start, length in sequence:
            segments[example].append(range(start, start + length))
    for example, (prompt_len, answer_len) in enumerate(examples):
        assert sorted(pos for segment in segments[example] for pos in segment) == list(
            range(prompt_len + answer_len)
        )
        if (
            limits.padding is None
            and prompt_len + answer_len <= limits.tokens
            and answer_len <= limits.loss_tokens
        ):
            assert len(segments[example]) == 1


def test_pairs_long_answers_with_short_answers():
    lengths = np.full(20, 50)
    prompt_lengths = np.repeat([45, 5], 10)
    sequences = list(
        plan_sequences(lengths, prompt_lengths, Limits(tokens=100, loss_tokens=50))
    )
    assert sequences == [[(10 + i, 0, 50), (i, 0, 50)] for i in range(10)]


def test_limits_must_be_positive():
    with pytest.raises(ValueError):
        Limits(loss_tokens=0)


def test_instruction_loss_mask_covers_only_answers(spark):
    rng = random.Random(1)
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    # Synthetic conversation turns.
    turns = [
        (
            f"t{n}",
            "why? " * rng.randrange(6) or None,
            "it is. " * rng.randrange(6) or None,
        )
        for n in range(60)
    ]
    df = spark.createDataFrame(turns, "turn string, text string, prompt string")
    shared_tokenizer = SharedTokenizer(spark, "byte_bpe_50k.json")
    limits = Limits(tokens=64, segments=4, loss_tokens=32)
    actual = {}
    for row in pack_examples(
        df,
        shared_tokenizer,
        9,
        limits,
        "turn",
        text_column="prompt",
        prompt_column="text",
    ).collect():
        pairs = list(
            zip(
                np.frombuffer(row.input_ids, "<u4").tolist(), row.loss_mask, strict=True
            )
        )
        assert pairs[row.n_tokens :] == [(9, 0)] * (64 - row.n_tokens)
        assert sum(row.loss_mask) == row.n_loss_tokens <= 32
        actual |= {
            segment.id: pairs[segment.offset : segment.offset + segment.length]
            for segment in row.segments
        }
    assert actual == {
        turn: [(token, 0) for token in encode_text(tokenizer, question)]
        + [(token, 1) for token in (*encode_text(tokenizer, answer), 9)]
        for turn, question, answer in turns
    }
