"""Test the corpus pipeline end to end on handcrafted cases. All texts and identifiers are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    PROSE,
    collect_multiset,
    read_table_rows,
    table,
    load_tokenizer,
)


def make_prose(topic):
    return PROSE.replace("keeper", topic)


def decode_documents(segments_df):
    ids_by_doc = defaultdict(list)
    for row in segments_df.orderBy("start").collect():
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    return {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rows = [
        (1, make_prose("baker") + " ###########"),
        (2, make_prose("baker")),
        (2, make_prose("baker")),
        (3, make_prose("baker") + " Later."),
        (4, make_prose("sailor")),
        (5, make_prose("miller") + " Ask ada(at)example.org"),
        (6, None),
        (None, make_prose("weaver")),
    ]
    pq.write_table(table(rows, "doc_id", "text"), tmp_path / "documents.parquet")
    pq.write_table(
        table([(1, make_prose("sailor")[40:130])], "item_id", "text"),
        tmp_path / "benchmark.parquet",
    )
    expected = {
        2: make_prose("baker"),
        5: make_prose("miller") + " Ask [EMAIL]",
        None: make_prose("weaver"),
    }
    assert decode_documents(corpus_pipeline.run(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("tables", "wanted"), [("odd", {11: make_prose("baker")}), ("empty", {})]
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, corpus_dirs, tables, wanted
):
    assert decode_documents(corpus_pipeline.run(spark, corpus_dirs[tables])) == wanted


@pytest.mark.parametrize("tables", ["odd", "blank", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_single_stage_preserves_schema_and_adds_no_rows(
    spark, corpus_dirs, name, tables
):
    input_df = spark.read.parquet(f"{corpus_dirs[tables]}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, corpus_dirs[tables])
    id_counts = collect_multiset(result_df.select("doc_id"))
    assert result_df.dtypes == input_df.dtypes
    assert id_counts <= Counter(
        read_table_rows(corpus_dirs[tables], "documents", "doc_id")
    )
    if tables == "odd":
        assert id_counts[11,] == 1
    if tables == "blank":
        assert id_counts.total() == (0 if name == "quality_rules" else 2)


def test_masking_preserves_schema_and_updates_n_chars(spark):
    input_df = spark.createDataFrame(
        pa.table(
            {"doc_id": [1, 2], "text": ["é 192.0.2.1", None], "n_chars": [11, None]}
        )
    )
    masked_df = corpus_pipeline.mask_identifiers(spark, input_df, "")
    assert masked_df.dtypes == input_df.dtypes
    assert [tuple(row) for row in masked_df.orderBy("doc_id").collect()] == [
        (1, "é [IP]", 6),
        (2, None, None),
    ]
