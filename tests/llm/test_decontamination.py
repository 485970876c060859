"""Test indexed phrase search and decontamination against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import pytest

from cinefold.llm import queries
from cinefold.llm.decontamination import measure_contamination, drop_contaminated
from cinefold.llm.phrase_index import build_index, find_phrases
from tests.llm.corpus import (
    collect_multiset,
    documents,
    lowercase_ascii,
    read_table_rows,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_matched_positions(doc_terms, item_terms, window, slop=0):
    """Return the positions in ``doc_terms`` covered by a match of any sliding window of ``item_terms``."""
    positions, doc_vocabulary = set(), set(doc_terms)
    for window_start in range(max(len(item_terms) - window + 1, bool(item_terms))):
        phrase = item_terms[window_start : window_start + window]
        for start in range(len(doc_terms) if doc_vocabulary.issuperset(phrase) else 0):
            n_matched = 0
            for pos in range(
                start,
                (
                    min(start + len(phrase) + slop, len(doc_terms))
                    if doc_terms[start] == phrase[0]
                    else 0
                ),
            ):
                n_matched += doc_terms[pos] == phrase[n_matched]
                if n_matched == len(phrase):
                    positions.update(range(start, pos + 1))
                    break
    return positions


def test_report_matches_brute_force(spark, corpus_dir):
    items = [
        (item_id, terms(text))
        for item_id, text in read_table_rows(corpus_dir, "benchmark", "item_id", "text")
    ]
    expected = Counter()
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        doc_terms = terms(text)
        hits = [
            (item_id, find_matched_positions(doc_terms, item_terms, 10))
            for item_id, item_terms in items
        ]
        n_matched = len(set().union(*(positions for _, positions in hits)))
        matched_item_ids = sorted(
            {
                str(item_id)
                for item_id, positions in hits
                if positions and item_id is not None
            }
        )
        digest = hashlib.sha256(",".join(matched_item_ids).encode()).hexdigest()
        expected[
            doc_id,
            len(doc_terms),
            n_matched,
            len(matched_item_ids),
            digest,
            n_matched > 0,
        ] += 1
    assert collect_multiset(queries.contamination_report(spark, corpus_dir)) == expected


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_do_not_depend_on_segments_or_query_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts, query_texts = (
        [
            " ".join(rng.choices("aaabbcd", k=rng.randrange(length_limit)))
            for _ in range(count)
        ]
        for count, length_limit in ((60, 25), (12, 9))
    )
    index = build_index(
        documents(spark, enumerate(texts)), f"{tmp_path}/index", segment_bytes=700
    )
    queries_df = spark.createDataFrame(
        list(enumerate(query_texts)), "id int, text string"
    )
    matches = find_phrases(
        index, queries_df, window=4, slop=slop, block_bytes=70
    ).collect()
    assert sorted(
        (row.id, int(row.query_id), pos)
        for row in matches
        for pos in range(row.start, row.end)
    ) == [
        (doc_id, query_id, pos)
        for doc_id, text in enumerate(texts)
        for query_id, query in enumerate(query_texts)
        for pos in sorted(find_matched_positions(text.split(), query.split(), 4, slop))
    ]


def test_more_query_blocks_do_not_increase_index_reads(spark, tmp_path):
    texts = [f"the item{i} of test{i}" for i in range(6)]
    index = build_index(documents(spark, enumerate(texts)), f"{tmp_path}/index")
    queries_df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")

    def measure_rows_read(block_bytes):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        assert (
            find_phrases(
                index.mapInArrow(count_rows, index.schema),
                queries_df,
                4,
                block_bytes=block_bytes,
            ).count()
            == 6
        )
        return rows_read.value

    assert measure_rows_read(block_bytes=45) == measure_rows_read(block_bytes=10_000)


def test_query_texts_are_not_collected_to_driver(spark, tmp_path, monkeypatch):
    index = build_index(documents(spark, [(1, "a red fox 7")]), f"{tmp_path}/index")
    queries_df = spark.range(200).selectExpr("id", "concat('red fox ', id) AS text")
    collected_rows = []

    def make_spy(method):
        def spy(*args, **kwargs):
            rows = list(method(*args, **kwargs))
            collected_rows.extend(rows)
            return rows

        return spy

    for name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(
            type(queries_df), name, make_spy(getattr(type(queries_df), name))
        )
    matches = find_phrases(index, queries_df, window=4, block_bytes=4000)
    assert len(collected_rows) < 10 and "fox" not in str(collected_rows)
    assert collect_multiset(
        matches.select("id", "query_id", "start", "end")
    ) == Counter([(1, "7", 1, 4)])


def test_deduplicates_queries_and_ignores_null_text(spark, tmp_path):
    index = build_index(documents(spark, [(1, "a red fox")]), f"{tmp_path}/index")
    queries_df = spark.createDataFrame(
        [(7, "red fox")] * 3 + [(8, None)], "id int, text string"
    )
    matches = find_phrases(index, queries_df, window=4, block_bytes=12)
    assert collect_multiset(
        matches.select("id", "query_id", "start", "end")
    ) == Counter([(1, "7", 1, 3)])


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [(1, "a red fox"), (1, "a red"), (2, "fox"), (None, "RED-fox"), (None, None)],
    )
    benchmark_df = spark.createDataFrame([(1, "red fox")], "item_id int, text string")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df.select("doc_id", "text")) == Counter(
        [(1, "a red"), (2, "fox"), (None, None)]
    )


def test_empty_benchmark_reports_no_contamination(spark, tmp_path):
    index = build_index(documents(spark, [(1, "a red fox")]), f"{tmp_path}/index")
    (row,) = measure_contamination(
        index, spark.createDataFrame([], "item_id int, text string")
    ).collect()
    assert tuple(row) == (1, 3, 0, [], [], False)
