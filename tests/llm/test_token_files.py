"""Test token IDs and token files against a reference that encodes each text without splitting it."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from cinefold.llm import queries, tokenization
from cinefold.llm.token_files import ShardReader, read_token_files, write_token_files
from cinefold.llm.tokenization import Encoder, SharedTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    encode_text,
    read_table_rows,
    load_tokenizer,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301\0.,;:!?'aZ7éΣ🎬",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(name)
    encoder = Encoder(tokenizer.to_str())

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=1)
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [[*encode_text(tokenizer, text), 1] for text in texts]

    assert_matches_reference()


def test_text_is_not_split_when_tokens_can_span_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, unk_token="?"))
    assert Encoder(tokenizer.to_str()).encode(pa.array(["a b", "a c"]))[0].tolist() == [
        70_000,
        0,
    ]


def test_report_matches_full_text_encoding(spark, corpus_dir):
    rows = queries.token_file_report(spark, corpus_dir).orderBy("start").collect()
    tokenizer = load_tokenizer("word_bpe_49k.json")
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, [*encode_text(tokenizer, text), 1]) for doc_id, text in docs]
    expected = sorted(
        ((doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded), key=repr
    )
    assert (
        sorted(((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows), key=repr)
        == expected
    )
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()


@pytest.mark.parametrize("length", [1, 16])
def test_shards_support_zero_copy_random_access(spark, tmp_path, configured, length):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = EDGE_CASE_TEXTS[:-1]
    output_dir = str(tmp_path)
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    shared_tokenizer = SharedTokenizer(spark, "byte_bpe_50k.json")
    write_token_files(
        documents(spark, enumerate(texts)), output_dir, shared_tokenizer, 7, length
    )
    # Simulate a truncated shard left by a failed task attempt.
    (tmp_path / "shard-00000000-lost.arrow").write_bytes(b"cut off")

    manifest = (
        spark.read.parquet(f"{output_dir}/shards").orderBy("first_token").collect()
    )
    all_ids = []
    assert len(manifest) > 1
    for entry in manifest:
        shard = ShardReader(output_dir, entry.file)
        assert len(shard) == entry.n_sequences and len(all_ids) == entry.first_token
        allocated_before = pa.total_allocated_bytes()
        sequences = list(shard)
        assert pa.total_allocated_bytes() <= allocated_before
        assert all(len(ids) == len(mask) == length for ids, mask in sequences)
        all_ids += [token for ids, mask in sequences for token in ids[mask.to_pylist()]]
    assert all_ids == [
        token for text in texts for token in (*encode_text(tokenizer, text), 7)
    ]
    rows = read_token_files(spark, output_dir).orderBy("doc_id").collect()
    assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == all_ids


def test_identical_rows_are_split_across_shards(spark, tmp_path, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(400, numPartitions=4).selectExpr(
        "1 AS doc_id", "'same' AS text"
    )
    write_token_files(
        duplicates_df,
        str(tmp_path),
        SharedTokenizer(spark, "byte_bpe_50k.json"),
        end_id=0,
    )
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 2
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 800, 2))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 300)
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    encoder = Encoder(tokenizer.to_str())
    for text in EDGE_CASE_TEXTS[:-1] * 2:
        assert encoder.encode(pa.array([text], pa.string()))[0].tolist() == encode_text(
            tokenizer, text
        )
