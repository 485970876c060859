"""Corpus directory fixtures: sample data, edge cases, blank texts and empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, PROSE, table

# These pages and benchmark items are synthetic test data.
PAGE = f"<p>{PROSE}\r\n\r\nWARC/1.1 é🎬"
EDGE_CASE_PAGES = [
    (9, "https://Blog.EXAMPLE.org/en/12?b=2&a=1#top", PAGE),
    (3, "http://example.org/es/", PAGE),
    (3, "http://example.org/es/", PAGE),
    (None, "http://notexample.org/es/1", PAGE),
    (None, "http://example.com/de/1", "y" * 100),
    (4, "http://example.org?next=/es/", "x" * 99),
    (5, "x://İ.com/fr/a b\r\nWARC-Type: y", "x" * 99),
    (6, "example.com/de/", "é" * 50),
    (7, "://com/de/http://org/", "é" * 50),
    (8, None, None),
    (10, "", ""),
    (11, "http://user@example.com:8080/de/" + "deep/" * 3000, "<div>word " * 20_000),
]
EDGE_CASE_BENCHMARK_ITEMS = [
    (10, PROSE[:120]),
    (9, "TWO, three!"),
    (9, "echo echo"),
    (2, None),
    (3, "?!"),
    (None, "w17 of w18"),
    (4, "ΟΔΟΣ"),
]


def _write(output_dir, documents, pages, benchmark_items):
    pq.write_table(table(documents, "doc_id", "text"), output_dir / "documents.parquet")
    pq.write_table(table(pages, "page_id", "url", "html"), output_dir / "pages.parquet")
    pq.write_table(
        table(benchmark_items, "item_id", "text"), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_dirs(small_dir, tmp_path_factory):
    return {
        "ordinary": small_dir,
        "odd": _write(
            tmp_path_factory.mktemp("odd_corpus"),
            EDGE_CASE_DOCUMENTS,
            EDGE_CASE_PAGES,
            EDGE_CASE_BENCHMARK_ITEMS,
        ),
        "blank": _write(
            tmp_path_factory.mktemp("blank_corpus"),
            [(None, None), (1, "")],
            [(1, None, None)],
            [],
        ),
        "empty": _write(tmp_path_factory.mktemp("empty_corpus"), [], [], []),
    }


@pytest.fixture(params=["ordinary", "odd", "blank", "empty"])
def corpus_dir(request, corpus_dirs):
    return corpus_dirs[request.param]
